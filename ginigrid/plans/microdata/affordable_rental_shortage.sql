-- uses: weighted_households, county_median_income
WITH judged AS (
    SELECT year, fips, hhwt, pct_of_median, w_median_inc * pct_of_median / 100 AS income_limit,
           hhincome <= income_limit + 1e-6 AS low, 40 * housing_cost::BIGINT <= income_limit + 1e-6 AS cheap
    FROM weighted_households JOIN county_median_income USING (year, fips),
         (VALUES (30), (50), (80)) limits(pct_of_median)
    WHERE ownershp = 2 AND housing_cost IS NOT NULL
)
SELECT year, fips, pct_of_median, income_limit,
       sum(if(low, hhwt, 0)) AS low_income_renters, sum(if(cheap, hhwt, 0)) AS affordable_homes,
       sum(if(cheap AND NOT low, hhwt, 0)) AS taken_by_richer, sum(if(low AND NOT cheap, hhwt, 0)) AS shortage,
       100 * sum(if(low AND cheap, hhwt, 0)) / sum(hhwt) FILTER (low) AS available_per_100
FROM judged GROUP BY ALL
