-- The validly keyed tract rows. cells[1] is the total; recency 1 marks the issue in force.
WITH keyed AS (
    SELECT row_no, file_name, issued_at, year::INT AS year,
           printf('%02s%03s%06s', trim(statea), trim(countya), trim(tracta)).replace(' ', '0') AS geoid,
           [if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN list_value(*COLUMNS('^e\d\d$'))] AS numbers
    FROM tract_bins
    WHERE regexp_full_match(year, ' *\d{4} *') AND regexp_full_match(statea, ' *\d+ *')
      AND regexp_full_match(countya, ' *\d+ *') AND regexp_full_match(tracta, ' *\d+ *')
)
SELECT * EXCLUDE (numbers), geoid[1:5] AS fips, geoid[1:2] AS state,
       [if(amount >= 0, amount, NULL) FOR amount IN numbers] AS cells,
       if(list_count(cells[2:]) = 16, list_sum(cells[2:]), NULL) AS n_households,
       row_number() OVER (PARTITION BY year, geoid ORDER BY issued_at DESC, row_no DESC) AS recency
FROM keyed
