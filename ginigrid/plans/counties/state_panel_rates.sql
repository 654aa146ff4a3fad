-- Adding 0 times the other operand leaves a county out of both sums if it lacks either.
-- uses: county_covariates
SELECT year, state, count(*) AS n_counties,
       100 * sum(pov_pop + 0 * pov_universe) / nullif(sum(pov_universe + 0 * pov_pop), 0) AS poverty_rate,
       100 * sum(burdened_renters + 0 * renter_units)
           / nullif(sum(renter_units + 0 * burdened_renters), 0) AS pct_burdened_renters,
       100 * sum(burdened_owners1 + 0 * owner_units)
           / nullif(sum(owner_units + 0 * burdened_owners1), 0) AS pct_burdened_owners,
       sum(total_population + 0 * land_area) / nullif(sum(land_area + 0 * total_population), 0) AS pop_density
FROM (SELECT *, unnest([fips[1:2], 'all']) AS state FROM county_covariates) GROUP BY ALL
