-- uses: income_bins_long, state_bin_medians
SELECT year, state, bin_id, fips, inc_group, n_households, median_inc, w_median_inc
FROM income_bins_long LEFT JOIN state_bin_medians USING (year, state, bin_id, inc_group)
WHERE bin_id > 0
