-- uses: rent_areas
SELECT year, area_code, old_code, new_code FROM rent_areas
