WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), vr AS (SELECT * FROM {vendor_records} v), enriched AS (
  SELECT v.id, u.id AS user_id FROM vr v LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
), occ AS (SELECT id, count(*) AS n FROM vr WHERE id IS NOT NULL GROUP BY id)
SELECT e.id, count(*) AS rows, count(DISTINCT e.user_id) AS distinct_users, any_value(o.n) > 1 AS from_repeats
FROM enriched e JOIN occ o ON e.id = o.id
GROUP BY e.id HAVING count(*) > 1
