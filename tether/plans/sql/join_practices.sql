SELECT u.id, u.practice_id, u.firstname, u.lastname, u.specialty, u.last_active_date, p.location
FROM app_user u JOIN user_practice p ON u.practice_id = p.id
