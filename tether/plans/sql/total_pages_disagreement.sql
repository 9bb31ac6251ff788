WITH used AS (
  SELECT page, arg_min(body, fetched_at) AS body FROM vendor_page WHERE status = 200 GROUP BY page
)
SELECT TRY_CAST(json_extract_string(body, '$.total_pages') AS BIGINT) AS total_pages, count(*) AS pages,
       min(page) AS min_page, max(page) AS max_page
FROM used GROUP BY 1
