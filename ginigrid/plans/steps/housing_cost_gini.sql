-- uses: household_microdata
WITH points AS (
    SELECT year, state, housing_cost::DOUBLE AS x, sum(greatest(hhwt, 0)) AS w
    FROM household_microdata WHERE housing_cost IS NOT NULL GROUP BY ALL
)
SELECT year, state, sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0) AS gini
FROM points a JOIN points b USING (year, state) GROUP BY ALL
