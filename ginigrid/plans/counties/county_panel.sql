-- uses: county_gini, county_covariates, county_rent, county_real_gdp, rural_urban_codes, panel_rates
SELECT county_gini.*,
       county_covariates.* EXCLUDE (year, fips, gini3, no_burden_info4)
                           REPLACE (panel_rates.pop_density AS pop_density),
       med_rent_2br, real_gdp, rucc_2013, panel_rates.* EXCLUDE (year, fips, pop_density)
FROM county_gini
LEFT JOIN county_covariates USING (year, fips) LEFT JOIN panel_rates USING (year, fips)
LEFT JOIN county_rent USING (year, fips) LEFT JOIN county_real_gdp USING (year, fips)
LEFT JOIN rural_urban_codes USING (fips)
