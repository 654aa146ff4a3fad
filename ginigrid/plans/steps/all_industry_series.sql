-- uses: gdp_series
SELECT row_no, fips, geo_name FROM gdp_series
WHERE description = 'All industry total' AND geo_name IS DISTINCT FROM 'United States'
