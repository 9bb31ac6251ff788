WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), pairs AS (
  SELECT v.id, u.id AS user_id FROM {vendor_records} v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
  WHERE v.id IS NOT NULL
)
SELECT id, count(DISTINCT user_id) AS matched_users, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM pairs GROUP BY id HAVING count(DISTINCT user_id) >= 2
