WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), t AS (
  SELECT DISTINCT v.specialty, v.id, u.id AS user_id FROM {vendor_records} v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
), r AS (
  SELECT specialty, CAST(row_number() OVER (PARTITION BY specialty ORDER BY id ASC NULLS LAST, user_id) AS INTEGER) AS rank, id, user_id FROM t
)
SELECT specialty, rank, id, user_id FROM r WHERE rank <= 3
