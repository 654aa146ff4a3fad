-- uses: ranked_households
SELECT year, band_interval, count(*) AS n_households, min(hhincome) AS lowest, max(hhincome) AS highest
FROM ranked_households WHERE bin_id IS NOT NULL GROUP BY ALL
