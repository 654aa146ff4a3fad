-- uses: household_microdata
SELECT source, sample_id, serial, 1200 * housing_cost::DOUBLE / nullif(hhincome, 0) AS pct_of_income
FROM household_microdata
