-- uses: weighted_households
WITH judged AS (
    SELECT *, if(ownershp = 1, 'owner', 'renter') AS tenure,
           if(hhincome > 0, 1200 * housing_cost::BIGINT, NULL) AS hundredfold_cost
    FROM weighted_households WHERE ownershp IN (1, 2)
)
SELECT year, state, tenure, bin_id,
       sum(if(hundredfold_cost IS NULL, hhwt, 0)) AS undetermined,
       sum(if(hundredfold_cost IS NULL, 0, hhwt)) AS units,
       sum(if(hundredfold_cost >= 30 * hhincome, hhwt, 0)) AS burdened,
       sum(if(hundredfold_cost >= 50 * hhincome, hhwt, 0)) AS severely_burdened,
       100 * burdened / nullif(units, 0) AS pct_burdened
FROM judged GROUP BY year, state, tenure, bin_id
