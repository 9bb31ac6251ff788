SELECT id, practice_id, firstname, lastname, specialty, last_active_date FROM app_user
