-- uses: weighted_households
WITH placed AS (
    SELECT *, sum(hhwt) OVER (area ORDER BY hhincome, hhwt ROWS UNBOUNDED PRECEDING)
              - hhwt / 2 - sum(hhwt) OVER area * pct / 100 AS place
    FROM weighted_households, (VALUES (10), (25), (50), (75), (90), (99)) AS wanted(pct)
    WINDOW area AS (PARTITION BY year, state, pct)
), around AS (
    SELECT year, state, pct,
           max(hhincome) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(hhincome) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
), found AS (
    SELECT year, state, list(coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0, x1) ORDER BY pct) AS q
    FROM around GROUP BY ALL
)
SELECT year, state, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90, q[6] AS p99,
       if(p10 > 0, p90 / p10, NULL) AS ratio_90_10
FROM found
