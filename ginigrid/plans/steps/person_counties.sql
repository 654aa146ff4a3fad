-- uses: survey_rows
SELECT source, row_no, printf('%02d%03d', statefip, countyfip) AS fips FROM survey_rows
