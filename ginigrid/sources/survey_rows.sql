-- The person rows of both vintages, each numbered within its household and within its person.
SELECT *,
       row_number() OVER (PARTITION BY source, sample_id, serial ORDER BY row_no) AS household_row,
       row_number() OVER (PARTITION BY source, sample_id, serial, pernum ORDER BY row_no) AS person_row
FROM (SELECT 'survey_persons' AS source, * FROM survey_persons
      UNION ALL BY NAME
      SELECT 'survey_persons_2018' AS source, * FROM survey_persons_2018)
