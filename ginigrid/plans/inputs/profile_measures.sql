WITH yearly AS (
    SELECT *, (2006 + dense_rank() OVER (ORDER BY file_name))::INT AS year
    FROM county_profiles WHERE ends_with(file_name, '.csv')
), firsts AS (
    SELECT year, printf('%05s', trim(c001)).replace(' ', '0') AS fips,
           [if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN list_value(*COLUMNS('^c\d+$'))] AS c
    FROM yearly WHERE regexp_full_match(c001, ' *\d+ *')
    QUALIFY row_number() OVER (PARTITION BY year, fips ORDER BY row_no) = 1
)
SELECT year, fips, c[54] AS total_population, c[56] AS land_area, c[57] AS pop_density,
       c[68] AS pop_65_74, c[69] AS pop_75_84, c[70] AS pop_85_up, c[85] AS black_pop,
       c[107] AS hispanic_pop, c[176] AS hh_inc, c[177] AS gini3, c[178] AS home_value,
       c[179] AS owner_occupied_units, c[182] AS owner_burden1, c[183] AS owner_burden2,
       c[184] AS no_burden_info1, c[187] AS owner_burden3, c[188] AS owner_burden4,
       c[189] AS no_burden_info2, c[200] AS renter_occupied_units, c[201] AS poor_renter_units,
       c[204] AS renter_burden1, c[208] AS renter_burden2, c[212] AS renter_burden3,
       c[216] AS renter_burden4, c[220] AS renter_burden5, c[221] AS no_burden_info3,
       c[222] AS no_burden_info4, c[245] AS pov_universe, c[246] AS extreme_pov_pop,
       c[259] AS pov_pop
FROM firsts
