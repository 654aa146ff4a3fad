-- uses: household_members, microdata_gini_rollup
WITH typed AS (
    SELECT year, unnest([state, 'all']) AS area, hhincome AS x, hhwt, concat_ws('/',
        CASE WHEN head_age < 35 THEN 'young' WHEN head_age < 65 THEN 'middle' WHEN head_age >= 65 THEN 'old' ELSE '' END,
        CASE WHEN head_educ < 7 THEN 'low' WHEN head_educ < 10 THEN 'some' WHEN head_educ >= 10 THEN 'high' ELSE '' END,
        least(n_persons, 3)) AS kind
    FROM household_members WHERE hhincome IS NOT NULL AND hhwt > 0
), totals AS (
    SELECT year, area, kind, sum(hhwt) AS total FROM typed GROUP BY ALL
), curve AS (
    SELECT typed.year, area, hhwt * base.total / now.total AS w, x * w AS own,
           sum(own) OVER (PARTITION BY typed.year, area ORDER BY x ROWS UNBOUNDED PRECEDING) AS through
    FROM typed JOIN totals now USING (year, area, kind) JOIN totals base USING (area, kind)
    WHERE base.year = 2006
), fixed AS (
    SELECT year, area, sum(w) AS covered,
           1 - sum(w * (2 * through - own)) / nullif(sum(w) * sum(own), 0) AS gini_fixed_mix
    FROM curve GROUP BY ALL
), ginis AS (
    SELECT * FROM microdata_gini_rollup LEFT JOIN fixed USING (year, area) WHERE level <> 'county'
)
SELECT now.year, area AS state, now.gini, base.gini AS gini_base, now.gini_fixed_mix,
       coalesce(now.covered, 0) / base.covered AS base_coverage,
       now.gini - now.gini_fixed_mix AS composition, now.gini_fixed_mix - base.gini AS remainder
FROM ginis now JOIN ginis base USING (area) WHERE base.year = 2006 AND now.year > 2006
