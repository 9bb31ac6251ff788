WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
)
SELECT v.page, v.id, v.firstname, v.lastname, v.practice_location, v.specialty, v.user_type_classification,
       v.last_active_date, v.active
FROM {vendor_records} v
WHERE NOT EXISTS (
  SELECT 1 FROM linkable u
  WHERE v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
    AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty)
