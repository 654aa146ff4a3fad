-- uses: gdp_cells
SELECT DISTINCT row_no, fips, geo_name, line_code, description FROM gdp_cells
