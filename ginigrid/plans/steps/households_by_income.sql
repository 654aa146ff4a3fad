-- uses: household_microdata
SELECT source, sample_id, serial, year, hhincome,
       row_number() OVER (PARTITION BY year ORDER BY hhincome NULLS LAST, source, sample_id, serial) AS position
FROM household_microdata
