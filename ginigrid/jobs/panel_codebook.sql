-- uses: county_panel
WITH cells AS (
    SELECT *, avg(value) OVER county AS county_mean, row_number() OVER county = 1 AS stands_for_county
    FROM (SELECT year, fips, COLUMNS(* EXCLUDE (year, fips))::DOUBLE FROM county_panel)
    UNPIVOT INCLUDE NULLS (value FOR "variable" IN (COLUMNS(* EXCLUDE (year, fips))))
    WINDOW county AS (PARTITION BY "variable", fips)
)
SELECT "variable", count(value) AS n_obs, count(*) - count(value) AS n_missing,
       count(DISTINCT fips) FILTER (value IS NOT NULL) AS n_counties,
       min(year) FILTER (value IS NOT NULL) AS first_year,
       max(year) FILTER (value IS NOT NULL) AS last_year,
       avg(value) AS mean, min(value) AS min_value, median(value) AS median, max(value) AS max_value,
       stddev_samp(value) AS sd, stddev_samp(county_mean) FILTER (stands_for_county) AS sd_between,
       stddev_samp(value - county_mean) AS sd_within
FROM cells GROUP BY ALL
