-- uses: weighted_households, state_bin_medians, microdata_gini_rollup
WITH points AS (
    SELECT year, state, w_median_inc AS x, sum(hhwt) AS w
    FROM weighted_households JOIN state_bin_medians USING (year, state, bin_id) GROUP BY ALL
), binned AS (
    SELECT year, state, sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0) AS gini_binned
    FROM points a JOIN points b USING (year, state) GROUP BY ALL
)
SELECT year, state, gini AS gini_exact, gini_binned, gini_binned - gini AS bias
FROM binned JOIN microdata_gini_rollup USING (year) WHERE level = 'state' AND area = state
