-- uses: household_microdata, income_bins
SELECT DISTINCT hhincome,
       (rank() OVER (ORDER BY hhincome) - 1) / nullif(count(*) OVER () - 1, 0) AS percentile
FROM household_microdata WHERE year = 2006 AND hhincome IS NOT NULL
QUALIFY hhincome IN (SELECT lowest FROM income_bins WHERE bin_id > 1)
