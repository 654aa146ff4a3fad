-- uses: tract_gini
WITH fifths AS (
    SELECT year, geoid,
           (1 + 5 * (rank() OVER (PARTITION BY year ORDER BY round(gini_w, 9)) - 1)
                // count(*) OVER (PARTITION BY year))::INT AS fifth
    FROM tract_gini WHERE gini_w IS NOT NULL
), moves AS (
    SELECT now.year, prior.fifth AS from_fifth, now.fifth AS to_fifth, count(*) AS n_tracts
    FROM fifths now JOIN fifths prior ON prior.geoid = now.geoid AND prior.year = now.year - 1
    GROUP BY ALL
)
SELECT *, n_tracts / sum(n_tracts) OVER (PARTITION BY year, from_fifth) AS share FROM moves
