WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), vr AS (SELECT * FROM {vendor_records} v), flagged AS (
  SELECT u.practice_id, u.id, EXISTS (
    SELECT 1 FROM vr v
    WHERE v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
      AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
  ) AS linked
  FROM linkable u
)
SELECT practice_id, count(*) AS users, count(DISTINCT id) FILTER (WHERE linked) AS linked_users,
       (count(DISTINCT id) FILTER (WHERE linked))::DOUBLE / count(*) AS coverage
FROM flagged GROUP BY practice_id
