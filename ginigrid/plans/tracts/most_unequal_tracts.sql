-- uses: tract_gini
SELECT year, geoid[1:2] AS state,
       (row_number() OVER (PARTITION BY year, state ORDER BY round(gini_w, 9) DESC, geoid))::INT AS place,
       geoid, gini_w, n_households
FROM tract_gini WHERE gini_w IS NOT NULL QUALIFY place <= 10
