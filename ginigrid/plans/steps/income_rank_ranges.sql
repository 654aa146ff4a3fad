-- uses: ranked_households
SELECT year, hhincome, pctile AS lbound,
       lead(pctile, 1, 1) OVER (PARTITION BY year ORDER BY hhincome) AS ubound
FROM (SELECT DISTINCT year, hhincome, pctile FROM ranked_households WHERE pctile IS NOT NULL)
