WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), e AS (
  SELECT v.*, u.id AS user_id FROM {vendor_records} v LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
), ids AS (SELECT id, count(*) AS n FROM e WHERE id IS NOT NULL GROUP BY id)
SELECT 'null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM e
UNION ALL SELECT 'repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM ids
UNION ALL SELECT 'unknown_user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_user)) FROM e
UNION ALL SELECT 'id_out_of_range', count(*) FILTER (WHERE id < -2147483648 OR id > 2147483647) FROM e
UNION ALL SELECT 'user_id_out_of_range', count(*) FILTER (WHERE user_id < -2147483648 OR user_id > 2147483647) FROM e
UNION ALL SELECT 'firstname_too_long', count(*) FILTER (WHERE length(firstname) > 255) FROM e
UNION ALL SELECT 'lastname_too_long', count(*) FILTER (WHERE length(lastname) > 255) FROM e
UNION ALL SELECT 'practice_location_too_long', count(*) FILTER (WHERE length(practice_location) > 255) FROM e
UNION ALL SELECT 'specialty_too_long', count(*) FILTER (WHERE length(specialty) > 50) FROM e
UNION ALL SELECT 'user_type_classification_too_long', count(*) FILTER (WHERE length(user_type_classification) > 50) FROM e
