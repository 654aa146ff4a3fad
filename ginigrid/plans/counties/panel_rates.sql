-- uses: county_covariates
SELECT year, fips, gini3 AS acs_gini, total_population / nullif(land_area, 0) AS pop_density,
       100 * pov_pop / nullif(pov_universe, 0) AS poverty_rate,
       100 * extreme_pov_pop / nullif(pov_universe, 0) AS extreme_pov_rate,
       100 * black_pop / nullif(total_population, 0) AS pct_black,
       100 * hispanic_pop / nullif(total_population, 0) AS pct_hispanic,
       100 * burdened_owners1 / nullif(owner_units, 0) AS pct_burdened_owners,
       100 * burdened_renters / nullif(renter_units, 0) AS pct_burdened_renters,
       100 * poor_burdened_renters / nullif(poor_renter_units, 0) AS pct_poor_burdened
FROM county_covariates
