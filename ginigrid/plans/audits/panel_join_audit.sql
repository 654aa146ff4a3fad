-- uses: county_gini, county_covariates, county_rent, county_real_gdp, rural_urban_codes
WITH offered AS (
    SELECT year, fips, 'covariates' AS source, total_population IS NOT NULL AS filled FROM county_covariates
    UNION ALL SELECT year, fips, 'rent', med_rent_2br IS NOT NULL FROM county_rent
    UNION ALL SELECT year, fips, 'gdp', real_gdp IS NOT NULL FROM county_real_gdp
    UNION ALL SELECT year, fips, 'rural', rucc_2013 IS NOT NULL
              FROM rural_urban_codes, (SELECT DISTINCT year FROM county_gini)
), spine AS (
    SELECT year, fips, unnest(['covariates', 'rent', 'gdp', 'rural']) AS source, true AS wanted
    FROM county_gini
)
SELECT year, source, count(wanted) AS n_spine, count(wanted) FILTER (filled) AS n_matched,
       count(wanted) FILTER (NOT filled) AS n_null_value,
       count(wanted) FILTER (filled IS NULL) AS n_unmatched, count(*) - count(wanted) AS n_unused
FROM spine FULL JOIN offered USING (year, fips, source) GROUP BY ALL HAVING n_spine > 0
