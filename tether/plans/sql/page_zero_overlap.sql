WITH used AS (SELECT DISTINCT page FROM vendor_page WHERE status = 200 AND page IN (0, 1)),
recs AS (SELECT * FROM {vendor_records} v WHERE page IN (0, 1)),
g AS (
  SELECT count(*) FILTER (WHERE page = 0) AS c0, count(*) FILTER (WHERE page = 1) AS c1
  FROM recs GROUP BY id, firstname, lastname, practice_location, specialty, user_type_classification, last_active_date
)
SELECT (SELECT count(*) FROM recs WHERE page = 0) AS page0_records,
       (SELECT count(*) FROM recs WHERE page = 1) AS page1_records,
       (SELECT count(DISTINCT id) FROM recs WHERE page = 0 AND id IN (SELECT id FROM recs WHERE page = 1)) AS shared_ids,
       (SELECT count(*) FROM used) = 2 AND NOT EXISTS (SELECT 1 FROM g WHERE c0 <> c1) AS identical
