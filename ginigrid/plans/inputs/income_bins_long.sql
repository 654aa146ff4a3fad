-- uses: income_bins
WITH early AS (
    SELECT *, 2005 + dense_rank() OVER (ORDER BY file_name) AS year
    FROM county_bins_early WHERE ends_with(file_name, 'with_ann.csv')
), published AS (
    SELECT year::INT AS year, printf('%05s', trim(geo_id2)).replace(' ', '0') AS fips,
           list_value(*COLUMNS('^e\d\d$')) AS cells
    FROM early WHERE regexp_full_match(geo_id2, ' *\d+ *')
    UNION ALL
    SELECT year::INT, printf('%02s%03s', trim(statea), trim(countya)).replace(' ', '0'),
           list_value(*COLUMNS('^e\d\d$'))
    FROM county_bins_late
    WHERE ends_with(file_name, 'county.csv') AND regexp_full_match(year, ' *\d{4} *')
      AND regexp_full_match(statea, ' *\d+ *') AND regexp_full_match(countya, ' *\d+ *')
)
SELECT year, fips, fips[1:2] AS state, bin_id, inc_group,
       if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(cell AS DOUBLE), NULL) AS n_households
FROM (SELECT *, cells[bin_id + 1] AS cell FROM published, income_bins)
