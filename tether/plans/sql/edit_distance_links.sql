WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), vr AS (SELECT * FROM {vendor_records} v), unmatched AS (
  SELECT v.* FROM vr v WHERE NOT EXISTS (
    SELECT 1 FROM linkable u
    WHERE v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
      AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty)
)
SELECT v.page, v.id, u.id AS user_id, v.lastname AS vendor_lastname, u.lastname AS user_lastname
FROM unmatched v JOIN linkable u
  ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.practice_location IS NOT DISTINCT FROM u.location
 AND v.specialty IS NOT DISTINCT FROM u.specialty
WHERE v.lastname IS NOT NULL AND u.lastname IS NOT NULL AND levenshtein(v.lastname, u.lastname) = 1
