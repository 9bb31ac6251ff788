SELECT u.id, u.practice_id FROM app_user u JOIN user_practice p ON u.practice_id = p.id
WHERE u.last_active_date IS NULL
