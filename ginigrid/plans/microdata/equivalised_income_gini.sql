-- uses: binned_households, survey_rows
WITH members AS (
    SELECT source, sample_id, serial, perwt, count(*) OVER (PARTITION BY source, sample_id, serial) AS size
    FROM survey_rows WHERE person_row = 1
), curve AS (
    SELECT year, state, perwt, hhincome / sqrt(size) AS x, x * perwt AS own,
           sum(own) OVER (PARTITION BY year, state ORDER BY x ROWS UNBOUNDED PRECEDING) AS through
    FROM binned_households JOIN members USING (source, sample_id, serial) WHERE perwt > 0
)
SELECT year, state, count(*) AS n_persons, sum(own) / sum(perwt) AS mean_income,
       1 - sum(perwt * (2 * through - own)) / nullif(sum(perwt) * sum(own), 0) AS gini
FROM curve GROUP BY ALL
