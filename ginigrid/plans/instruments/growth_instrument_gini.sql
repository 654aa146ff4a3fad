-- uses: predicted_distribution, state_bin_medians, band_income_growth
WITH points AS (
    SELECT year, fips, n_households AS w, start * growth_since_2006 AS x
    FROM (SELECT *, fips[1:2] AS state FROM predicted_distribution)
    JOIN band_income_growth USING (year, bin_id)
    LEFT JOIN (SELECT state, bin_id, w_median_inc AS start FROM state_bin_medians WHERE year = 2006)
        USING (state, bin_id)
)
SELECT year, fips,
       if(count(a.w * a.x) = 16 * 16,
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS iv_gini_growth
FROM points a JOIN points b USING (year, fips) GROUP BY ALL
