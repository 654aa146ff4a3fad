SELECT row_no, file_name, c001 AS fips, c054 AS total_population, c056 AS land_area,
       c057 AS pop_density, c068 AS pop_65_74, c069 AS pop_75_84, c070 AS pop_85_up,
       c085 AS black_pop, c107 AS hispanic_pop, c176 AS hh_inc, c177 AS gini3, c178 AS home_value,
       c179 AS owner_occupied_units, c182 AS owner_burden1, c183 AS owner_burden2,
       c184 AS no_burden_info1, c187 AS owner_burden3, c188 AS owner_burden4,
       c189 AS no_burden_info2, c200 AS renter_occupied_units, c201 AS poor_renter_units,
       c204 AS renter_burden1, c208 AS renter_burden2, c212 AS renter_burden3,
       c216 AS renter_burden4, c220 AS renter_burden5, c221 AS no_burden_info3,
       c222 AS no_burden_info4, c245 AS pov_universe, c246 AS extreme_pov_pop, c259 AS pov_pop
FROM county_profiles
