-- uses: household_microdata
SELECT * FROM household_microdata WHERE year = 2006
