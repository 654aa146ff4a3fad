-- uses: survey_rows
SELECT source, row_no, hhincome, nullif(hhincome, 9999999) AS reported_income FROM survey_rows
