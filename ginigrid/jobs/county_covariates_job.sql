-- uses: county_covariates
SELECT * FROM county_covariates
