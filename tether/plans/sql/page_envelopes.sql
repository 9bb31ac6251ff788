WITH used AS (
  SELECT page, arg_min(body, fetched_at) AS body FROM vendor_page WHERE status = 200 GROUP BY page
)
SELECT page, TRY_CAST(json_extract_string(body, '$.total_pages') AS BIGINT) AS total_pages,
       CAST(json_array_length(body, '$.users') AS INTEGER) AS user_count
FROM used
