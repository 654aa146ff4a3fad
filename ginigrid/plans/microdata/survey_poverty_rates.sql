-- uses: household_members, survey_rows
WITH persons AS (
    SELECT home.year, state, fips, age, perwt AS w, home.hhincome / sqrt(n_persons) AS x
    FROM household_members home JOIN survey_rows USING (source, sample_id, serial)
    WHERE person_row = 1 AND perwt > 0 AND home.hhincome IS NOT NULL
), placed AS (
    SELECT year, x, sum(w) OVER (nation ORDER BY x, w ROWS UNBOUNDED PRECEDING)
                    - w / 2 - sum(w) OVER nation / 2 AS place
    FROM persons WINDOW nation AS (PARTITION BY year)
), around AS (
    SELECT year, max(x) FILTER (place <= 0) AS x0, max(place) FILTER (place <= 0) AS p0,
           min(x) FILTER (place > 0) AS x1, min(place) FILTER (place > 0) AS p1
    FROM placed GROUP BY ALL
), judged AS (
    SELECT *, coalesce(x0 - (x1 - x0) * p0 / (p1 - p0), x0) / 2 AS line, (x < line - 1e-6)::INT AS poor
    FROM (SELECT *, 'county' AS level, fips AS area FROM persons WHERE fips IS NOT NULL
          UNION ALL SELECT *, 'state', state FROM persons
          UNION ALL SELECT *, 'nation', 'all' FROM persons) JOIN around USING (year)
)
SELECT year, level, area, count(*) AS n_persons, line AS poverty_line,
       100 * sum(w * poor) / sum(w) AS poverty_rate,
       100 * sum(w * (x < line / 2 - 1e-6)::INT) / sum(w) AS extreme_pov_rate,
       100 * sum(w * poor) FILTER (age < 18) / sum(w) FILTER (age < 18) AS child_poverty_rate,
       if(line > 0, 100 * sum(w * poor * (line - x) / line) / sum(w), NULL) AS poverty_gap
FROM judged GROUP BY year, level, area, line
