-- uses: household_microdata, income_bins
SELECT source, sample_id, serial, hhincome, bin_id, inc_group
FROM household_microdata LEFT JOIN income_bins ON hhincome BETWEEN lowest AND highest
