-- uses: tract_bin_counts, state_bin_medians
WITH shares AS (
    SELECT year, geoid, bin_id, n AS n_households, n / nullif(total, 0) AS pct_hh,
           if(count(n * w_median_inc) OVER tract = 16,
              n * w_median_inc / nullif(sum(n * w_median_inc) OVER tract, 0), NULL) AS pct_inc,
           sum(n) OVER (tract ORDER BY bin_id) / nullif(total, 0) AS cum_share
    FROM tract_bin_counts LEFT JOIN state_bin_medians USING (year, state, bin_id)
    WINDOW tract AS (PARTITION BY year, geoid)
)
SELECT *, 1 - cum_share AS pct_richer, pct_inc * (pct_hh + 2 * pct_richer) AS score,
       sum(score) OVER (PARTITION BY year, geoid) AS total_score
FROM shares
