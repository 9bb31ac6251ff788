WITH last AS (
  SELECT * FROM vendor_user_load WHERE create_date = (SELECT max(create_date) FROM vendor_user_load)
), linkable AS (
  SELECT u.id AS user_id, u.firstname, u.lastname, u.specialty, p.location,
         CAST(u.last_active_date AS DATE) AS day, CAST(u.last_active_date AS DATE) > DATE '2017-01-03' AS recent
  FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), today AS (
  SELECT DISTINCT v.id, u.user_id, u.recent, u.day
  FROM last v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
), before AS (
  SELECT DISTINCT id, user_id, user_active, user_last_active_date FROM last WHERE user_id IS NOT NULL
)
SELECT DISTINCT coalesce(b.id, t.id) AS id, coalesce(b.user_id, t.user_id) AS user_id,
       CASE WHEN t.id IS NULL THEN 'removed' WHEN b.id IS NULL THEN 'added' ELSE 'updated' END AS change,
       t.recent AS user_active, t.day AS user_last_active_date
FROM before b FULL JOIN today t ON b.id = t.id AND b.user_id = t.user_id
WHERE t.id IS NULL OR b.id IS NULL OR b.user_active IS DISTINCT FROM t.recent OR b.user_last_active_date IS DISTINCT FROM t.day
