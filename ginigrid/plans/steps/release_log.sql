-- uses: survey_rows
SELECT source, row_no, sample_id, serial, pernum, issued_at FROM survey_rows
