-- uses: tract_bin_counts, state_bin_medians
WITH usable AS (
    SELECT year, geoid, bin_id, n FROM tract_bin_counts WHERE total > 0 AND year BETWEEN 2006 AND 2018
), wanted AS (
    SELECT year::INT AS year, geoid, bin_id
    FROM (SELECT DISTINCT geoid, bin_id FROM usable), range(2006, 2019) AS years(year)
), filled AS (
    SELECT w.*, w.geoid[1:2] AS state,
           CASE WHEN a.year = b.year THEN 'observed' WHEN a.year < b.year THEN 'interpolated'
                ELSE 'outside' END AS basis,
           if(a.year = b.year, a.n,
              (a.n * (b.year - w.year) + b.n * (w.year - a.year)) / (b.year - a.year)) AS n
    FROM wanted w
    ASOF LEFT JOIN usable a ON a.geoid = w.geoid AND a.bin_id = w.bin_id AND a.year <= w.year
    ASOF LEFT JOIN usable b ON b.geoid = w.geoid AND b.bin_id = w.bin_id AND b.year >= w.year
), points AS (
    SELECT year, geoid, n AS w, median_inc AS u, w_median_inc AS x
    FROM filled LEFT JOIN state_bin_medians USING (year, state, bin_id)
), ginis AS (
    SELECT year, geoid,
           if(count(a.w * a.u) = count(*),
              sum(a.w * b.w * abs(a.u - b.u)) / nullif(2 * sum(a.w * b.w * a.u), 0), NULL) AS gini_uw,
           if(count(a.w * a.x) = count(*),
              sum(a.w * b.w * abs(a.x - b.x)) / nullif(2 * sum(a.w * b.w * a.x), 0), NULL) AS gini_w
    FROM points a JOIN points b USING (year, geoid) GROUP BY ALL
)
SELECT year, geoid, basis,
       c[1] AS e01, c[2] AS e02, c[3] AS e03, c[4] AS e04, c[5] AS e05, c[6] AS e06, c[7] AS e07,
       c[8] AS e08, c[9] AS e09, c[10] AS e10, c[11] AS e11, c[12] AS e12, c[13] AS e13,
       c[14] AS e14, c[15] AS e15, c[16] AS e16, list_sum(c) AS n_households, gini_uw, gini_w
FROM (SELECT year, geoid, basis, list(n ORDER BY bin_id) AS c FROM filled GROUP BY ALL)
JOIN ginis USING (year, geoid)
