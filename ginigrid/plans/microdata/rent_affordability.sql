-- uses: weighted_households, county_rent
SELECT year, fips, sum(hhwt) AS renters, med_rent_2br,
       if(med_rent_2br IS NULL, NULL, sum(if(hhincome < 40 * med_rent_2br, hhwt, 0))) AS priced_out,
       100 * priced_out / renters AS pct_priced_out
FROM weighted_households LEFT JOIN county_rent USING (year, fips)
WHERE ownershp = 2 AND fips IS NOT NULL GROUP BY year, fips, med_rent_2br
