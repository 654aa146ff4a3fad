-- uses: household_microdata
SELECT DISTINCT year, state, fips FROM household_microdata
