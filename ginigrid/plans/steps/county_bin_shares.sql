-- uses: county_bin_scores
SELECT year, fips, bin_id, n_households, pct_hh FROM county_bin_scores
