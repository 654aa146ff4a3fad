-- uses: county_gini, profile_measures
WITH pairs AS (
    SELECT year, gini3, unnest(['gini_uw', 'gini_w', 'iv_gini_uw', 'iv_gini_w']) AS measure,
           unnest([gini_uw, gini_w, iv_gini_uw, iv_gini_w]) AS computed
    FROM county_gini LEFT JOIN profile_measures USING (year, fips)
)
SELECT year, measure, count(computed - gini3) AS n_counties, avg(computed - gini3) AS mean_diff,
       sqrt(avg((computed - gini3) ^ 2)) AS rmse, nullif(corr(computed, gini3), 'NaN') AS correlation
FROM pairs GROUP BY ALL
