-- Every household with its national percent rank and its fixed band.
-- uses: household_microdata, fixed_bands
WITH ranked AS (
    SELECT *, if(hhincome IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY hhincome) - 1)
              / nullif(count(hhincome) OVER (PARTITION BY year) - 1, 0) AS pctile
    FROM household_microdata
)
SELECT ranked.*, bin_id, inc_group, band_interval
FROM ranked LEFT JOIN fixed_bands ON pctile > low AND pctile <= high
