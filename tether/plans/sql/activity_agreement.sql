WITH linkable AS (
  SELECT u.*, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), m AS (
  SELECT v.active AS vendor_active, CAST(u.last_active_date AS DATE) > DATE '2017-01-03' AS db_active
  FROM {vendor_records} v JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
), cells AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) t(vendor_active, db_active))
SELECT c.vendor_active, c.db_active, count(m.vendor_active) AS pairs
FROM cells c LEFT JOIN m ON m.vendor_active = c.vendor_active AND m.db_active = c.db_active
GROUP BY c.vendor_active, c.db_active
