-- uses: county_bin_counts, national_band_medians
SELECT bands.year, fips, bin_id, n_households, median_income, w_median_inc
FROM county_bin_counts base JOIN national_band_medians bands USING (bin_id)
WHERE base.year = 2006 AND bands.year <> 2006
