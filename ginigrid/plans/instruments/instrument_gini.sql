-- uses: predicted_distribution
WITH points AS (
    SELECT year, fips, n_households AS w, median_income AS u, w_median_inc AS x
    FROM predicted_distribution
)
SELECT year, fips,
       if(count(a.w * a.u) = count(*),
          sum(a.w * b.w * abs(a.u - b.u)) / nullif(2 * sum(a.w * b.w * a.u), 0), NULL) AS iv_gini_uw,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS iv_gini_w
FROM points a JOIN points b USING (year, fips) GROUP BY ALL
