-- uses: tract_issues
SELECT year, geoid, issued_at, row_no, file_name FROM tract_issues
