-- uses: survey_rows
SELECT source, sample_id, serial, year, printf('%02d', statefip) AS state,
       printf('%02d%03d', statefip, countyfip) AS fips, nullif(hhincome, 9999999) AS hhincome,
       hhwt, ownershp, rooms, housing_cost
FROM survey_rows
WHERE household_row = 1 AND (source = 'survey_persons' OR (hhincome >= 0 AND hhincome <> 9999999))
