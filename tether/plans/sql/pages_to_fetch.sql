WITH t AS (
  SELECT max(TRY_CAST(json_extract_string(body, '$.total_pages') AS BIGINT)) AS last_page
  FROM vendor_page WHERE status = 200 AND json_valid(body)
), wanted AS (SELECT unnest(range(0, (SELECT last_page FROM t) + 1)) AS page),
stats AS (
  SELECT page, count(*) AS attempts, arg_max(status, fetched_at) AS last_status,
         count(*) FILTER (WHERE status = 200) AS ok
  FROM vendor_page GROUP BY page
)
SELECT w.page, coalesce(s.attempts, 0) AS attempts, CAST(s.last_status AS INTEGER) AS last_status
FROM wanted w LEFT JOIN stats s ON s.page = w.page
WHERE coalesce(s.ok, 0) = 0
