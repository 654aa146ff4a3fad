-- The Gini as 1 less twice the area under the Lorenz curve.
-- uses: weighted_households
WITH areas AS (
    SELECT year, 'county' AS level, fips AS area, hhincome, hhwt FROM weighted_households
    UNION ALL SELECT year, 'state', state, hhincome, hhwt FROM weighted_households
    UNION ALL SELECT year, 'nation', 'all', hhincome, hhwt FROM weighted_households
), curve AS (
    SELECT *, hhincome * hhwt AS own,
           sum(own) OVER (PARTITION BY year, level, area ORDER BY hhincome ROWS UNBOUNDED PRECEDING) AS through
    FROM areas WHERE area IS NOT NULL
)
SELECT year, level, area, count(*) AS n_households,
       1 - sum(hhwt * (2 * through - own)) / nullif(sum(hhwt) * sum(own), 0) AS gini
FROM curve GROUP BY ALL
