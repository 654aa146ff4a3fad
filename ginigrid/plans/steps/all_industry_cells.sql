-- uses: gdp_cells, all_industry_series
SELECT row_no, fips, year, cell FROM gdp_cells SEMI JOIN all_industry_series USING (row_no)
