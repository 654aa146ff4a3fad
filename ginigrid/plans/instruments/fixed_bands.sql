-- The 16 fixed percentile bands: above low, up to and including high.
-- uses: income_bins
SELECT bin_id, inc_group, breaks[bin_id]::DOUBLE AS low, breaks[bin_id + 1]::DOUBLE AS high,
       '(' || breaks[bin_id] || ',' || breaks[bin_id + 1] || ']' AS band_interval
FROM income_bins,
     (SELECT ['-Inf', '0.074', '0.132', '0.187', '0.245', '0.299', '0.355', '0.406', '0.457',
              '0.503', '0.589', '0.696', '0.815', '0.887', '0.926', '0.962', '1'] AS breaks)
WHERE bin_id > 0
