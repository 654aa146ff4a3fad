-- uses: household_microdata, county_bin_counts, state_bin_medians
WITH tails AS (
    SELECT year, state, sum(hhwt) / nullif(sum(hhwt * ln(hhincome / 200000)), 0) AS alpha
    FROM household_microdata WHERE hhincome >= 200000 AND hhwt > 0 GROUP BY ALL
), points AS (
    SELECT year, fips, bin_id, alpha, n_households AS w,
           if(bin_id = 16 AND alpha > 1, 200000 * alpha / (alpha - 1), w_median_inc) AS x
    FROM county_bin_counts
    LEFT JOIN state_bin_medians USING (year, state, bin_id) LEFT JOIN tails USING (year, state)
)
SELECT year, fips, a.alpha, max(a.x) FILTER (a.bin_id = 16) AS top_income,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS gini_pareto
FROM points a JOIN points b USING (year, fips) GROUP BY ALL
