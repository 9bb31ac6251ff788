WITH used AS (
  SELECT page, arg_min(body, fetched_at) AS body FROM vendor_page WHERE status = 200 GROUP BY page
)
SELECT CAST(json_array_length(body, '$.users') AS INTEGER) AS user_count, count(*) AS pages FROM used GROUP BY 1
