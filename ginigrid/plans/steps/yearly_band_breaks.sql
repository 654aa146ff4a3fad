-- uses: ranked_households, income_bins
SELECT year AS base_year, income_bins.bin_id,
       round_even(round(1000 * count(*) FILTER (hhincome <= highest) / (count(*) - 1), 10), 0) / 1000 AS ubound
FROM ranked_households, income_bins
WHERE pctile IS NOT NULL AND income_bins.bin_id BETWEEN 1 AND 15 GROUP BY ALL
