-- uses: tract_issues
SELECT delivered.file_name,
       CASE WHEN trim(delivered.year, ' ') = 'Data File Year' THEN 'label_row'
            WHEN geoid IS NULL THEN 'bad_key'
            WHEN recency > 1 THEN 'superseded'
            WHEN list_count(cells) < 17 THEN 'bad_cell'
            WHEN abs(cells[1] - n_households) > 0.5 THEN 'total_mismatch'
            WHEN cells[1] = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(*) AS n_rows, min(row_no) AS first_row_no
FROM tract_bins delivered LEFT JOIN tract_issues USING (row_no) GROUP BY ALL
