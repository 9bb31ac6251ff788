WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), v AS (
  SELECT v.*, EXISTS (
    SELECT 1 FROM linkable u
    WHERE v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
      AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
  ) AS hit
  FROM {vendor_records} v
)
SELECT user_type_classification, count(*) AS vendor_rows, count(*) FILTER (WHERE hit) AS matched_rows,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS match_rate
FROM v GROUP BY user_type_classification
