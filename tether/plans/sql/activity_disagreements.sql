WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), m AS (
  SELECT v.id, u.id AS user_id, v.last_active_date, CAST(u.last_active_date AS DATE) AS user_last_active_date,
         v.active, CAST(u.last_active_date AS DATE) > DATE '2017-01-03' AS user_active
  FROM {vendor_records} v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
)
SELECT id, user_id, last_active_date, user_last_active_date, active, user_active,
       CAST(last_active_date - user_last_active_date AS INTEGER) AS gap_days
FROM m WHERE active <> user_active
