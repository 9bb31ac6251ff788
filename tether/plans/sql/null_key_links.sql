WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
)
SELECT v.id, u.id AS user_id,
       CAST((v.firstname IS NULL)::INT + (v.lastname IS NULL)::INT + (v.practice_location IS NULL)::INT
            + (v.specialty IS NULL)::INT AS INTEGER) AS null_parts
FROM {vendor_records} v JOIN linkable u
  ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
 AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
WHERE v.firstname IS NULL OR v.lastname IS NULL OR v.practice_location IS NULL OR v.specialty IS NULL
