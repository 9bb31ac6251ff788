WITH f AS (SELECT * FROM (VALUES (true), (false)) t(active))
SELECT f.active, count(v.active) AS records, count(DISTINCT v.id) AS distinct_ids
FROM f LEFT JOIN {vendor_records} v ON v.active = f.active GROUP BY f.active
