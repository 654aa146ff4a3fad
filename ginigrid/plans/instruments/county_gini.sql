-- uses: observed_gini, instrument_gini
SELECT * FROM observed_gini LEFT JOIN instrument_gini USING (year, fips) WHERE year > 2006
