-- uses: household_microdata
SELECT source, sample_id, serial, hhincome,
       if(hhincome IS NULL, NULL, rank() OVER (ORDER BY hhincome) - 1)
           / nullif(count(hhincome) OVER () - 1, 0) AS pctile
FROM household_microdata
