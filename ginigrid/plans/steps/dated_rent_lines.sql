SELECT file_name, line_text, year
FROM rent_lines JOIN (SELECT file_name, (2006 + row_number() OVER (ORDER BY file_name))::INT AS year
                      FROM rent_files WHERE ends_with(file_name, '.csv')) USING (file_name)
