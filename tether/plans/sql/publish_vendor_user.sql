WITH latest AS (
  SELECT * FROM {vendor_records} WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) = 1
), linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), linked AS (
  SELECT v.id, v.firstname, v.lastname, v.practice_location, v.specialty, v.user_type_classification,
         v.last_active_date, v.active, u.id AS user_id,
         CAST(u.last_active_date AS DATE) > DATE '2017-01-03' AS user_active,
         CAST(u.last_active_date AS DATE) AS user_last_active_date
  FROM latest v
  LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
), best AS (
  SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY id ORDER BY user_last_active_date DESC NULLS LAST, user_id) = 1
)
SELECT * FROM best
WHERE id BETWEEN -2147483648 AND 2147483647 AND coalesce(user_id BETWEEN -2147483648 AND 2147483647, true)
  AND coalesce(length(firstname) <= 255, true) AND coalesce(length(lastname) <= 255, true)
  AND coalesce(length(practice_location) <= 255, true) AND coalesce(length(specialty) <= 50, true)
  AND coalesce(length(user_type_classification) <= 50, true)
