-- uses: tract_issues
WITH usable AS (
    SELECT geoid, year, year - lag(year) OVER (PARTITION BY geoid ORDER BY year) - 1 AS gap
    FROM tract_issues WHERE recency = 1 AND n_households > 0
), runs AS (
    SELECT *, count(*) FILTER (gap IS DISTINCT FROM 0) OVER (PARTITION BY geoid ORDER BY year) AS run
    FROM usable
)
SELECT geoid, min(year) AS first_year, max(year) AS last_year, nullif(max(gap), 0) AS gap_before,
       first_year <= 2006 AND last_year >= 2018 AS balanced
FROM runs GROUP BY geoid, run
