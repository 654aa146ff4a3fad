-- uses: tract_gini, tract_bin_counts, state_bin_medians
WITH scored AS (
    SELECT * FROM tract_gini WHERE gini_w IS NOT NULL
), points AS (
    SELECT year, fips, w_median_inc AS x, sum(n) AS w
    FROM tract_bin_counts JOIN scored USING (year, geoid) JOIN state_bin_medians USING (year, state, bin_id)
    GROUP BY ALL
), pooled AS (
    SELECT year, fips, sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0) AS gini_pooled
    FROM points a JOIN points b USING (year, fips) GROUP BY ALL
)
SELECT year, fips, count(*) AS n_tracts, sum(n_households) AS n_households, gini_pooled,
       sum(gini_w * n_households) / sum(n_households) AS mean_tract_gini
FROM (SELECT *, geoid[1:5] AS fips FROM scored) JOIN pooled USING (year, fips) GROUP BY ALL
