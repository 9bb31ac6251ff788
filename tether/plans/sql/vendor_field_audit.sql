WITH used AS (
  SELECT page, arg_min(body, fetched_at) AS body FROM vendor_page WHERE status = 200 GROUP BY page
), recs AS (SELECT unnest(CAST(json_extract(body, '$.users') AS JSON[])) AS r FROM used),
keyed AS (SELECT unnest(json_keys(r)) AS field, r FROM recs),
per AS (
  SELECT field, count(*) AS present,
         count(*) FILTER (WHERE json_type(json_extract(r, '$."' || field || '"')) = 'NULL') AS nulls
  FROM keyed GROUP BY field
),
known AS (SELECT unnest(['id', 'firstname', 'lastname', 'practice_location', 'specialty',
                         'user_type_classification', 'last_active_date']) AS field),
fields AS (SELECT field FROM per UNION SELECT field FROM known)
SELECT f.field,
       f.field IN ('id', 'firstname', 'lastname', 'practice_location', 'specialty', 'user_type_classification', 'last_active_date') AS known,
       coalesce(per.present, 0) AS present, coalesce(per.nulls, 0) AS nulls,
       (SELECT count(*) FROM recs) - coalesce(per.present, 0) AS absent
FROM fields f LEFT JOIN per ON per.field = f.field
