-- Over all ordered pairs, the sum of wi * wj * xi is total weight times total income.
-- uses: county_bin_counts, state_bin_medians
WITH points AS (
    SELECT year, fips, n_households AS w, median_inc AS u, w_median_inc AS x
    FROM county_bin_counts LEFT JOIN state_bin_medians USING (year, state, bin_id)
)
SELECT year, fips,
       if(count(a.w * a.u) = count(*),
          sum(a.w * b.w * abs(a.u - b.u)) / nullif(2 * sum(a.w * b.w * a.u), 0), NULL) AS gini_uw,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS gini_w
FROM points a JOIN points b USING (year, fips) GROUP BY ALL
