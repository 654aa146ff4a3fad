-- uses: county_gini
SELECT * FROM county_gini
