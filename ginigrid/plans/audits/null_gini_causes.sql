-- uses: observed_gini, county_bin_counts, state_bin_medians
SELECT year, fips, (16 - count(n_households))::INT AS n_missing_counts,
       (16 - count(w_median_inc))::INT AS n_missing_medians,
       CASE WHEN n_missing_medians = 16 THEN 'no_survey'
            WHEN n_missing_medians > 0 THEN 'empty_state_bin'
            WHEN n_missing_counts > 0 THEN 'missing_count' ELSE 'zero_total' END AS cause
FROM observed_gini JOIN county_bin_counts USING (year, fips)
LEFT JOIN state_bin_medians USING (year, state, bin_id)
WHERE gini_w IS NULL GROUP BY year, fips
