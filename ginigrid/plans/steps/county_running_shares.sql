-- uses: county_bin_scores
SELECT year, fips, bin_id, cum_share, pct_richer FROM county_bin_scores
