-- uses: county_panel
SELECT year, coalesce(rucc_2013, 0) AS rucc_2013, count(*) AS n_counties,
       sum(total_population) AS population,
       sum(gini_w * w) / sum(w) FILTER (gini_w IS NOT NULL) AS mean_gini_w,
       sum(iv_gini_w * w) / sum(w) FILTER (iv_gini_w IS NOT NULL) AS mean_iv_gini_w,
       sum(med_rent_2br * w) / sum(w) FILTER (med_rent_2br IS NOT NULL) AS mean_rent
FROM (SELECT *, if(total_population > 0, total_population, NULL) AS w FROM county_panel) GROUP BY ALL
