-- uses: weighted_households
WITH placed AS (
    SELECT *, sum(hhwt) OVER (PARTITION BY year) AS total,
           sum(hhwt) OVER (PARTITION BY year ORDER BY hhincome ROWS UNBOUNDED PRECEDING) - hhwt AS below
    FROM weighted_households
)
SELECT year, pct::INT AS pct_households,
       sum(hhincome * least(hhwt, greatest(total * pct / 100 - below, 0)))
           / nullif(sum(hhincome * hhwt), 0) AS income_share
FROM placed, range(101) AS cuts(pct) GROUP BY ALL
