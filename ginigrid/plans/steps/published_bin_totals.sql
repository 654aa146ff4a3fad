-- uses: income_bins_long
SELECT year, inc_group, sum(n_households) AS n_households, nullif(bin_id, 0) AS position
FROM income_bins_long GROUP BY ALL
