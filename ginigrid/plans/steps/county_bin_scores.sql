-- uses: county_bin_counts, state_bin_medians
WITH shares AS (
    SELECT year, fips, bin_id, n_households, n_households * w_median_inc AS income,
           if(count(n_households) OVER county = 16,
              n_households / nullif(sum(n_households) OVER county, 0), NULL) AS pct_hh,
           if(count(income) OVER county = 16 AND pct_hh IS NOT NULL,
              income / nullif(sum(income) OVER county, 0), NULL) AS pct_inc
    FROM county_bin_counts LEFT JOIN state_bin_medians USING (year, state, bin_id)
    WINDOW county AS (PARTITION BY year, fips)
), running AS (
    SELECT * EXCLUDE (income), sum(pct_hh) OVER (PARTITION BY year, fips ORDER BY bin_id) AS cum_share
    FROM shares
)
SELECT *, 1 - cum_share AS pct_richer, pct_inc * (pct_hh + 2 * pct_richer) AS score,
       sum(score) OVER (PARTITION BY year, fips) AS total_score
FROM running
