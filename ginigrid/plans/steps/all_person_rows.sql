SELECT * FROM survey_persons UNION ALL BY NAME SELECT * FROM survey_persons_2018
