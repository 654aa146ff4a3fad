-- uses: weighted_households
WITH placed AS (
    SELECT *, sum(hhwt) OVER area AS total,
           sum(hhwt) OVER (area ORDER BY hhincome ROWS UNBOUNDED PRECEDING) - hhwt AS below
    FROM weighted_households WINDOW area AS (PARTITION BY year, state)
), poorest AS (
    SELECT year, state, pct, sum(hhincome * least(hhwt, greatest(total * pct / 100 - below, 0))) AS income
    FROM placed, (VALUES (20), (40), (60), (80), (90), (95), (99), (100)) AS cuts(pct) GROUP BY ALL
), curves AS (
    SELECT year, state, map_from_entries(list((pct, income))) AS held FROM poorest GROUP BY ALL
)
SELECT year, state, held[20] / whole AS q1_share, (held[40] - held[20]) / whole AS q2_share,
       (held[60] - held[40]) / whole AS q3_share, (held[80] - held[60]) / whole AS q4_share,
       1 - held[80] / whole AS q5_share, 1 - held[95] / whole AS top5_share,
       1 - held[99] / whole AS top1_share,
       if(held[40] > 0, (held[100] - held[90]) / held[40], NULL) AS palma
FROM (SELECT *, nullif(held[100], 0) AS whole FROM curves)
