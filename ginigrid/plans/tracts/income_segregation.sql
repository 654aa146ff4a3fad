-- uses: tract_issues
WITH classes AS (
    SELECT year, fips, n_households, list_sum(cells[2:5]) AS low, list_sum(cells[14:17]) AS high,
           low / nullif(sum(low) OVER county, 0) - high / nullif(sum(high) OVER county, 0) AS gap
    FROM tract_issues WHERE recency = 1 AND n_households > 0
    WINDOW county AS (PARTITION BY year, fips)
)
SELECT year, fips, count(*) AS n_tracts, sum(abs(gap)) / 2 AS dissimilarity,
       sum(low * low / n_households) / nullif(sum(low), 0) AS isolation
FROM classes GROUP BY ALL
