-- uses: household_microdata, rural_urban_codes
SELECT fips, source, sample_id, serial, year, rucc_2013
FROM household_microdata LEFT JOIN rural_urban_codes USING (fips)
