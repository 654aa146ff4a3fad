-- uses: gdp_cells
SELECT fips, year, amount / 1000000 AS real_gdp
FROM gdp_cells
WHERE year >= 2007 AND description = 'All industry total' AND geo_name IS DISTINCT FROM 'United States'
QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY row_no) = 1
