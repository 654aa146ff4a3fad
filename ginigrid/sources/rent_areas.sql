-- The lines of the yearly rent files that have an area code, each read by its file's header.
WITH files AS (
    SELECT file_name, (2006 + row_number() OVER (ORDER BY file_name))::INT AS year,
           [lower(trim(name, ' "' || chr(65279))) FOR name IN string_split(header_text, ',')] AS names
    FROM rent_files WHERE ends_with(file_name, '.csv')
), lines AS (
    SELECT year, names,
           [nullif(if(regexp_full_match(field, ' *".*" *'), replace(trim(field, ' ')[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*"[^,]*|[^,]*),', 1)] AS fields
    FROM rent_lines JOIN files USING (file_name)
), picked AS (
    SELECT year,
           trim(fields[list_position(names, if(year <= 2012, 'fips', 'fips2010'))], ' ') AS area,
           [if(regexp_full_match(cell, ' *\d+ *'), printf('%10s', trim(cell)).replace(' ', '0'), NULL)
            FOR cell IN [fields[coalesce(list_position(names, 'fips2000'), list_position(names, 'fips'))],
                         fields[list_position(names, 'fips2010')]]] AS codes,
           fields[list_position(names, 'areaname')] AS area_name,
           [if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN [fields[list_position(names, 'rent50_' || rooms)] FOR rooms IN range(5)]] AS rents
    FROM lines
)
SELECT year, lpad(area, greatest(10, length(area))::INT, '0') AS area_code, area_code[1:5] AS fips,
       area_name, rents[1] AS rent_0br, rents[2] AS rent_1br, rents[3] AS rent_2br,
       rents[4] AS rent_3br, rents[5] AS rent_4br, codes[1] AS old_code, codes[2] AS new_code
FROM picked WHERE regexp_full_match(area, '\d+')
