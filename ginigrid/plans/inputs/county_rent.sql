-- uses: rent_areas
SELECT fips, year, if(count(rent_2br) = count(*), max(rent_2br), NULL) AS med_rent_2br
FROM rent_areas GROUP BY ALL
