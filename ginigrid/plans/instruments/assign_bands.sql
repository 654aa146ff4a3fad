-- uses: ranked_households
SELECT source, sample_id, serial, year, hhincome, pctile, bin_id, inc_group, band_interval
FROM ranked_households
