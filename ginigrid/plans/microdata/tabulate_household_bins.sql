-- uses: surveyed_bin_counts
SELECT year, fips, n_households, list_sum(e) AS e00,
       e[1] AS e01, e[2] AS e02, e[3] AS e03, e[4] AS e04, e[5] AS e05, e[6] AS e06,
       e[7] AS e07, e[8] AS e08, e[9] AS e09, e[10] AS e10, e[11] AS e11, e[12] AS e12,
       e[13] AS e13, e[14] AS e14, e[15] AS e15, e[16] AS e16
FROM (SELECT year, fips, sum(n)::BIGINT AS n_households, list(weight ORDER BY bin_id) AS e
      FROM surveyed_bin_counts GROUP BY ALL)
