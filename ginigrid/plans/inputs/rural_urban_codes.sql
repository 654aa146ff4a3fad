SELECT printf('%05s', trim(fips)).replace(' ', '0') AS fips,
       arg_min_null(if(regexp_full_match(rucc_2013, ' *\d{1,9} *'), try_cast(rucc_2013 AS INT), NULL),
                    row_no) AS rucc_2013
FROM rural_codes WHERE regexp_full_match(fips, ' *\d+ *') GROUP BY 1
