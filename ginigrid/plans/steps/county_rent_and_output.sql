-- uses: income_bins_long, county_rent, county_real_gdp
SELECT * FROM (SELECT DISTINCT year, fips FROM income_bins_long)
LEFT JOIN county_rent USING (year, fips) LEFT JOIN county_real_gdp USING (year, fips)
