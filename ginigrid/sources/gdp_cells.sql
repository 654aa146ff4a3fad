-- Every data line of the output file, once per year.
WITH lines AS (
    SELECT row_no,
           [nullif(if(regexp_full_match(field, ' *".*" *'), replace(trim(field, ' ')[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*"[^,]*|[^,]*),', 1)] AS fields,
           ltrim(trim(fields[1], ' '), '0') AS digits
    FROM gdp_lines
)
SELECT row_no, year::INT AS year, lpad(digits, greatest(5, length(digits))::INT, '0') AS fips,
       fields[2] AS geo_name, fields[7] AS description,
       if(regexp_full_match(fields[5], ' *\d{1,9} *'), try_cast(fields[5] AS INT), NULL) AS line_code,
       fields[year - 1992] AS cell,
       if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(cell AS DOUBLE), NULL) AS amount
FROM lines, range(2001, 2019) AS years(year)
WHERE regexp_full_match(fields[1], ' *\d+ *')
