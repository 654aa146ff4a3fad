-- The counts in force, one row per tract, year and bin.
-- uses: tract_issues
SELECT year, geoid, fips, state, row_no, bin_id::INT AS bin_id, cells[bin_id + 1] AS n,
       n_households AS total
FROM tract_issues, range(1, 17) AS bins(bin_id) WHERE recency = 1
