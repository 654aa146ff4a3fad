SELECT * FROM survey_persons
