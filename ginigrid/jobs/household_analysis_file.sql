-- uses: household_members, county_panel
SELECT household_members.* EXCLUDE (rooms),
       if(hhincome > 0, 40 * housing_cost::BIGINT >= hhincome, NULL) AS burdened,
       county_panel.fips IS NOT NULL AS in_panel,
       gini_w, iv_gini_w, poverty_rate, home_value, med_rent_2br, real_gdp, rucc_2013
FROM household_members LEFT JOIN county_panel USING (year, fips)
