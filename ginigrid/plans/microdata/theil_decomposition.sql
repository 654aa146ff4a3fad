-- uses: weighted_households
WITH means AS (
    SELECT year, hhincome AS x, hhincome * hhwt AS income,
           sum(income) OVER nation / sum(hhwt) OVER nation AS m,
           sum(income) OVER area / sum(hhwt) OVER area AS s,
           sum(income) OVER county / sum(hhwt) OVER county AS c
    FROM weighted_households WHERE hhincome > 0
    WINDOW nation AS (PARTITION BY year), area AS (PARTITION BY year, state),
           county AS (PARTITION BY year, state, coalesce(fips, state || '000'))
)
SELECT year, count(*) AS n_households, sum(income * ln(x / m)) / sum(income) AS theil,
       sum(income * ln(s / m)) / sum(income) AS between_states,
       sum(income * ln(c / s)) / sum(income) AS between_counties,
       sum(income * ln(x / c)) / sum(income) AS within_counties
FROM means GROUP BY ALL
