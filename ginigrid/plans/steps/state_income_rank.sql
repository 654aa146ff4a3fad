-- uses: household_microdata
SELECT source, sample_id, serial, year, state, hhincome,
       if(hhincome IS NULL, NULL, rank() OVER (area ORDER BY hhincome) - 1)
           / nullif(count(hhincome) OVER area - 1, 0) AS pctile
FROM household_microdata WINDOW area AS (PARTITION BY year, state)
