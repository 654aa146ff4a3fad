-- uses: observed_gini, county_bin_counts, state_bin_medians, county_bin_medians
WITH points AS (
    SELECT year, fips, bin_id, n_households AS w, own.w_median_inc IS NOT NULL AS is_local,
           coalesce(own.w_median_inc, statewide.w_median_inc) AS x
    FROM county_bin_counts
    LEFT JOIN state_bin_medians statewide USING (year, state, bin_id)
    LEFT JOIN county_bin_medians own USING (year, fips, bin_id)
)
SELECT year, fips, gini_w,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS gini_local,
       (count(DISTINCT a.bin_id) FILTER (a.is_local))::INT AS n_local_bins
FROM points a JOIN points b USING (year, fips) JOIN observed_gini USING (year, fips) GROUP BY ALL
