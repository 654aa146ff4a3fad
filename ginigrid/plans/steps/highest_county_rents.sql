-- uses: rent_areas
SELECT year, fips, if(count(COLUMNS('rent_.br')) = count(*), max(COLUMNS('rent_.br')), NULL) AS '\0'
FROM rent_areas GROUP BY ALL
