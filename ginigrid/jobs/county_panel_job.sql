-- uses: county_panel
SELECT * FROM county_panel
