-- uses: weighted_households
WITH curve AS (
    SELECT *, hhincome * hhwt AS own,
           sum(own) OVER (PARTITION BY end_year, fips ORDER BY hhincome ROWS UNBOUNDED PRECEDING) AS through
    FROM weighted_households JOIN range(2010, 2019) AS periods(end_year)
        ON year BETWEEN end_year - 4 AND end_year
    WHERE fips IS NOT NULL
)
SELECT end_year::INT AS end_year, fips, count(DISTINCT year)::INT AS n_years, count(*) AS n_households,
       1 - sum(hhwt * (2 * through - own)) / nullif(sum(hhwt) * sum(own), 0) AS gini
FROM curve GROUP BY ALL
