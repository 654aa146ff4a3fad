-- uses: national_band_medians
SELECT now.year, now.bin_id, now.w_median_inc,
       if(prior.w_median_inc > 0, now.w_median_inc / prior.w_median_inc, NULL) AS growth_1y,
       if(base.w_median_inc > 0, now.w_median_inc / base.w_median_inc, NULL) AS growth_since_2006
FROM national_band_medians now
LEFT JOIN national_band_medians prior ON prior.bin_id = now.bin_id AND prior.year = now.year - 1
LEFT JOIN national_band_medians base ON base.bin_id = now.bin_id AND base.year = 2006
