-- uses: tract_issues, income_bins
SELECT year, geoid, bin_id, cells[bin_id + 1] AS n_households, inc_group
FROM tract_issues, income_bins WHERE recency = 1
