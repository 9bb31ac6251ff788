WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), vr AS (SELECT * FROM {vendor_records} v), enriched AS (
  SELECT v.id FROM vr v LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
)
SELECT 'practices' AS stage, (SELECT count(*) FROM user_practice) AS row_count
UNION ALL SELECT 'users', (SELECT count(*) FROM app_user)
UNION ALL SELECT 'joined_users', (SELECT count(*) FROM linkable)
UNION ALL SELECT 'vendor_users', (SELECT count(*) FROM vr)
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched)
