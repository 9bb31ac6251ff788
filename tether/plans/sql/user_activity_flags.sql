SELECT id, CAST(last_active_date AS DATE) AS last_active_day,
       CAST(last_active_date AS DATE) > DATE '2017-01-03' AS user_active
FROM app_user
