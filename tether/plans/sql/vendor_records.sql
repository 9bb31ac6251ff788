-- Typed vendor records of the used pages (earliest status-200 response per page).
WITH used AS (
  SELECT page, arg_min(body, fetched_at) AS body, min(fetched_at) AS fetched_at
  FROM vendor_page WHERE status = 200 GROUP BY page
), recs AS (
  SELECT page, fetched_at, unnest(CAST(json_extract(body, '$.users') AS JSON[])) AS r FROM used
), typed AS (
  SELECT page, fetched_at,
         TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS id,
         json_extract_string(r, '$.firstname') AS firstname,
         json_extract_string(r, '$.lastname') AS lastname,
         json_extract_string(r, '$.practice_location') AS practice_location,
         json_extract_string(r, '$.specialty') AS specialty,
         json_extract_string(r, '$.user_type_classification') AS user_type_classification,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.last_active_date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(json_extract_string(r, '$.last_active_date'), '%Y-%m-%d') AS DATE) END AS last_active_date
  FROM recs
)
SELECT page, id, firstname, lastname, practice_location, specialty, user_type_classification,
       last_active_date, last_active_date > DATE '2017-01-03' AS active, fetched_at
FROM typed
