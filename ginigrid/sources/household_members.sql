-- The cleaned households with the make-up of their persons.
-- uses: household_microdata, survey_rows
SELECT * FROM household_microdata JOIN (
    SELECT source, sample_id, serial, count(*)::INT AS n_persons,
           (count(*) FILTER (age < 18))::INT AS n_children, (count(*) FILTER (age >= 65))::INT AS n_seniors,
           (count(*) FILTER (empstat = 1))::INT AS n_employed,
           any_value(age) FILTER (pernum = 1) AS head_age, any_value(educ) FILTER (pernum = 1) AS head_educ
    FROM survey_rows WHERE person_row = 1 GROUP BY ALL
) USING (source, sample_id, serial)
