-- uses: gdp_cells
SELECT row_no, year, fips, geo_name, line_code, trim(description, ' ') AS industry,
       length(regexp_extract(description, '^ *'))::INT AS depth, amount AS gdp_thousands,
       if(trim(cell, ' ') IN ('(D)', '(NA)', '(NM)'), trim(cell, ' ()'), NULL) AS mark
FROM gdp_cells
