WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), used AS (
  SELECT page, min(fetched_at) AS fetched_at FROM vendor_page WHERE status = 200 GROUP BY page
)
SELECT v.id, v.firstname, v.lastname, v.practice_location, v.specialty, v.user_type_classification,
       v.last_active_date, v.active, u.id AS user_id,
       CAST(u.last_active_date AS DATE) > DATE '2017-01-03' AS user_active,
       CAST(u.last_active_date AS DATE) AS user_last_active_date
FROM {vendor_records} v
JOIN used ON used.page = v.page AND used.fetched_at > TIMESTAMP '2017-02-02 03:00:00'
LEFT JOIN linkable u
  ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
 AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
