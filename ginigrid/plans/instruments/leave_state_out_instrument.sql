-- uses: predicted_distribution, ranked_households
WITH predicted AS (
    SELECT *, fips[1:2] AS left_out FROM predicted_distribution
), placed AS (
    SELECT *, sum(hhwt) OVER (band ORDER BY hhincome, hhwt ROWS UNBOUNDED PRECEDING)
              - hhwt / 2 - sum(hhwt) OVER band / 2 AS place
    FROM ranked_households JOIN (SELECT DISTINCT left_out FROM predicted) ON state <> left_out
    WHERE bin_id IS NOT NULL AND hhwt > 0
    WINDOW band AS (PARTITION BY year, bin_id, left_out)
), around AS (
    SELECT year, bin_id, left_out,
           max(hhincome) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(hhincome) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
), points AS (
    SELECT year, fips, n_households AS w, coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0) AS x
    FROM predicted LEFT JOIN around USING (year, bin_id, left_out)
)
SELECT year, fips,
       if(count(a.w * a.x) = count(*),
          sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS iv_gini_outside
FROM points a JOIN points b USING (year, fips) GROUP BY ALL
