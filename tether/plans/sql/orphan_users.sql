SELECT u.id, u.practice_id,
       CASE WHEN u.practice_id IS NULL THEN 'no_practice_id' ELSE 'unknown_practice' END AS reason,
       u.last_active_date IS NOT NULL AS has_date
FROM app_user u WHERE NOT EXISTS (SELECT 1 FROM user_practice p WHERE p.id = u.practice_id)
