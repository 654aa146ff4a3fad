-- uses: household_microdata, income_bins
SELECT source, sample_id, serial, year, hhincome
FROM household_microdata SEMI JOIN income_bins ON hhincome = lowest
