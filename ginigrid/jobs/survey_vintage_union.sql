-- uses: survey_rows
SELECT source, sample_id, serial, pernum, year, statefip, countyfip, hhwt, perwt,
       nullif(hhincome, 9999999) AS hhincome, ownershp, rooms, housing_cost, age, educ, empstat,
       gq, respmode
FROM survey_rows WHERE person_row = 1
