-- uses: profile_measures
SELECT year, fips, total_population, land_area, pop_density, pop_65_74, pop_75_84, pop_85_up,
       black_pop, hispanic_pop, hh_inc, gini3, home_value, poor_renter_units, no_burden_info4,
       pov_universe, extreme_pov_pop, pov_pop,
       owner_occupied_units - no_burden_info1 - no_burden_info2 AS owner_units,
       owner_burden1 + owner_burden3 AS burdened_owners1,
       2 * owner_burden2 AS burdened_owners2,
       renter_burden1 AS poor_burdened_renters,
       renter_occupied_units - no_burden_info3 - no_burden_info4 AS renter_units,
       renter_burden1 + renter_burden2 + renter_burden3 + renter_burden4 + renter_burden5 AS burdened_renters
FROM profile_measures
