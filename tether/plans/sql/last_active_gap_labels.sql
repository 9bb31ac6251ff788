WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), m AS (
  SELECT v.id, u.id AS user_id,
         CAST(trunc(abs(epoch_us(CAST(v.last_active_date AS TIMESTAMP)) - epoch_us(u.last_active_date)) / 1000000.0) AS BIGINT) AS gap_seconds
  FROM {vendor_records} v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
)
SELECT id, user_id, gap_seconds, CASE WHEN gap_seconds >= 0 THEN concat_ws(', ', CASE WHEN (gap_seconds // 604800) > 0 THEN CAST((gap_seconds // 604800) AS VARCHAR) || ' week' || CASE WHEN (gap_seconds // 604800) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((gap_seconds // 86400) % 7) > 0 THEN CAST(((gap_seconds // 86400) % 7) AS VARCHAR) || ' day' || CASE WHEN ((gap_seconds // 86400) % 7) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((gap_seconds // 3600) % 24) > 0 THEN CAST(((gap_seconds // 3600) % 24) AS VARCHAR) || ' hour' || CASE WHEN ((gap_seconds // 3600) % 24) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((gap_seconds // 60) % 60) > 0 THEN CAST(((gap_seconds // 60) % 60) AS VARCHAR) || ' minute' || CASE WHEN ((gap_seconds // 60) % 60) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((gap_seconds // 1) % 60) > 0 THEN CAST(((gap_seconds // 1) % 60) AS VARCHAR) || ' second' || CASE WHEN ((gap_seconds // 1) % 60) <> 1 THEN 's' ELSE '' END END) END AS gap_label FROM m
