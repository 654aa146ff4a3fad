-- uses: survey_rows
SELECT source, sample_id, serial, count(*) AS n_rows, count(DISTINCT [hhincome]) AS n_incomes,
       count(DISTINCT [hhwt]) AS n_weights, count(DISTINCT [statefip, countyfip]) AS n_places,
       arg_min_null(hhincome, row_no) AS first_income, arg_max_null(hhincome, row_no) AS last_income
FROM survey_rows GROUP BY ALL HAVING greatest(n_incomes, n_weights, n_places) > 1
