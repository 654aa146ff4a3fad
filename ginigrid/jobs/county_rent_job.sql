-- uses: county_rent
SELECT * FROM county_rent
