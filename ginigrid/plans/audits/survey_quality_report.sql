-- uses: survey_rows
SELECT source, year, count(*) AS n_rows, count(*) FILTER (person_row = 1) AS n_persons,
       count(*) FILTER (household_row = 1) AS n_households,
       count(*) FILTER (household_row = 1 AND hhincome IS NULL) AS n_income_null,
       count(*) FILTER (household_row = 1 AND hhincome = 9999999) AS n_income_code,
       count(*) FILTER (household_row = 1 AND hhincome < 0) AS n_income_negative,
       count(*) FILTER (household_row = 1 AND hhwt <= 0) AS n_no_weight,
       count(*) FILTER (household_row = 1 AND (countyfip IS NULL OR countyfip = 0)) AS n_no_county
FROM survey_rows GROUP BY ALL
