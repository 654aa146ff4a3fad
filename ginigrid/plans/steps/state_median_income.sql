-- uses: state_income_quantiles
SELECT year, state, p50 AS w_median_inc FROM state_income_quantiles
