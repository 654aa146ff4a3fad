-- uses: household_microdata
WITH placed AS (
    SELECT *, sum(w) OVER (area ORDER BY x, w ROWS UNBOUNDED PRECEDING)
              - w / 2 - sum(w) OVER area / 2 AS place
    FROM (SELECT year, fips, housing_cost AS x, if(hhwt > 0, hhwt, NULL) AS w
          FROM household_microdata WHERE fips IS NOT NULL)
    WINDOW area AS (PARTITION BY year, fips)
), around AS (
    SELECT year, fips, count(x) = count(*) AS complete, median(x) AS middle,
           max(x) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(x) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
)
SELECT year, fips, if(complete, middle, NULL) AS median,
       if(complete, coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0), NULL) AS weighted_median
FROM around
