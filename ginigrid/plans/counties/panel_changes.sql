-- uses: county_panel
SELECT now.year, now.fips, now.gini_w - prior.gini_w AS d_gini_w,
       now.iv_gini_w - prior.iv_gini_w AS d_iv_gini_w,
       now.poverty_rate - prior.poverty_rate AS d_poverty_rate,
       now.med_rent_2br / nullif(prior.med_rent_2br, 0) AS rent_growth,
       now.real_gdp / nullif(prior.real_gdp, 0) AS gdp_growth,
       (now.gini_w + prior.gini_w + earlier.gini_w) / 3 AS gini_w_3y
FROM county_panel now
LEFT JOIN county_panel prior ON prior.fips = now.fips AND prior.year = now.year - 1
LEFT JOIN county_panel earlier ON earlier.fips = now.fips AND earlier.year = now.year - 2
