WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), vr AS (SELECT * FROM {vendor_records} v), enriched AS (
  SELECT v.active, u.id AS user_id, CAST(u.last_active_date AS DATE) > DATE '2017-01-03' AS user_active
  FROM vr v LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
)
SELECT (SELECT count(*) FROM app_user) AS total_users,
       (SELECT count(*) FROM vr) AS total_vendor_users,
       count(*) AS total_enriched,
       count(*) FILTER (WHERE user_id IS NOT NULL) AS total_matches,
       count(*) FILTER (WHERE user_id IS NOT NULL AND active IS TRUE) AS matches_vendor_active,
       count(*) FILTER (WHERE user_id IS NOT NULL AND active IS NOT TRUE) AS matches_vendor_inactive,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_active IS TRUE) AS matches_db_active,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_active IS NOT TRUE) AS matches_db_inactive
FROM enriched
