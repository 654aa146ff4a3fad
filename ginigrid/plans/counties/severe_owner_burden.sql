-- uses: profile_measures, county_covariates
SELECT year, fips, owner_units, burdened_owners2, owner_burden2 + owner_burden4 AS severe_owners,
       100 * severe_owners / nullif(owner_units, 0) AS pct_severe_owners
FROM county_covariates JOIN profile_measures USING (year, fips)
