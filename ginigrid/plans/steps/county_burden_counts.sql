-- uses: profile_measures, county_covariates
SELECT profile_measures.*, owner_units, burdened_owners1, burdened_owners2,
       owner_burden2 + owner_burden4 AS severe_owners, poor_burdened_renters, renter_units, burdened_renters
FROM profile_measures JOIN county_covariates USING (year, fips)
