-- uses: survey_rows
SELECT source, sample_id, serial, row_no, year, statefip, countyfip, hhincome, hhwt, ownershp,
       rooms, housing_cost
FROM survey_rows WHERE household_row = 1
