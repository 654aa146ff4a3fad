SELECT row_no, sample_id, serial, pernum, perwt AS weight, age, educ AS education,
       empstat AS employment, issued_at
FROM survey_persons
