-- The households with a known income, and its bin.
-- uses: household_microdata, income_bins
SELECT household_microdata.*, bin_id, inc_group
FROM household_microdata JOIN income_bins ON hhincome BETWEEN lowest AND highest
