-- uses: tract_bin_counts, income_bins
WITH running AS (
    SELECT *, greatest(lowest, 0) AS low, if(bin_id = 16, 0, highest + 1 - low) AS width,
           sum(n) OVER (PARTITION BY year, geoid ORDER BY bin_id) AS through
    FROM tract_bin_counts JOIN income_bins USING (bin_id)
)
SELECT year, geoid, min(bin_id) FILTER (total > 0 AND through >= total / 2) AS median_bin,
       arg_min(low + width * (total / 2 - (through - n)) / n, bin_id)
           FILTER (total > 0 AND through >= total / 2) AS median_inc
FROM running GROUP BY ALL
