WITH dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(TIMESTAMP '2016-11-03', TIMESTAMP '2017-02-03', INTERVAL 7 DAY) t(d)
), vr AS (SELECT * FROM {vendor_records} v), linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), pairs AS (
  SELECT v.last_active_date AS vd, CAST(u.last_active_date AS DATE) AS ud
  FROM vr v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
)
SELECT d.as_of,
       (SELECT count(*) FROM vr WHERE last_active_date > d.as_of - 30) AS vendor_active,
       (SELECT count(*) FROM linkable WHERE CAST(last_active_date AS DATE) > d.as_of - 30) AS db_active,
       (SELECT count(*) FROM pairs WHERE vd > d.as_of - 30 AND ud > d.as_of - 30) AS both_active
FROM dates d
