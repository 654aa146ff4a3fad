-- uses: survey_rows
SELECT source, row_no, printf('%02d', statefip) AS state, printf('%03d', countyfip) AS county
FROM survey_rows
