-- uses: survey_rows
SELECT source, row_no, hhincome FROM survey_rows WHERE hhincome >= 0 AND hhincome <> 9999999
