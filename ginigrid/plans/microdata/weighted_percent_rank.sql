-- uses: household_microdata
SELECT source, sample_id, serial, year, state, hhincome,
       if(hhincome IS NULL, NULL, coalesce(sum(w) OVER (nation ORDER BY hhincome
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / nullif(sum(w) OVER nation, 0) AS national_rank,
       if(hhincome IS NULL, NULL, coalesce(sum(w) OVER (area ORDER BY hhincome
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / nullif(sum(w) OVER area, 0) AS state_rank
FROM (SELECT *, if(hhincome IS NULL, 0, greatest(hhwt, 0)) AS w FROM household_microdata)
WINDOW nation AS (PARTITION BY year), area AS (PARTITION BY year, state)
