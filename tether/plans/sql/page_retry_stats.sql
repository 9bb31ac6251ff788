WITH p AS (
  SELECT page, min(fetched_at) FILTER (WHERE status = 200) AS first_ok, min(fetched_at) AS first_try
  FROM vendor_page GROUP BY page
), s AS (
  SELECT p.page,
         (SELECT count(*) FROM vendor_page v WHERE v.page = p.page AND v.fetched_at < p.first_ok) AS failed_attempts,
         CAST(trunc((epoch_us(first_ok) - epoch_us(first_try)) / 1000000.0) AS BIGINT) AS wait_seconds
  FROM p WHERE first_ok IS NOT NULL
)
SELECT page, failed_attempts, wait_seconds, CASE WHEN wait_seconds >= 0 THEN concat_ws(', ', CASE WHEN (wait_seconds // 604800) > 0 THEN CAST((wait_seconds // 604800) AS VARCHAR) || ' week' || CASE WHEN (wait_seconds // 604800) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((wait_seconds // 86400) % 7) > 0 THEN CAST(((wait_seconds // 86400) % 7) AS VARCHAR) || ' day' || CASE WHEN ((wait_seconds // 86400) % 7) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((wait_seconds // 3600) % 24) > 0 THEN CAST(((wait_seconds // 3600) % 24) AS VARCHAR) || ' hour' || CASE WHEN ((wait_seconds // 3600) % 24) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((wait_seconds // 60) % 60) > 0 THEN CAST(((wait_seconds // 60) % 60) AS VARCHAR) || ' minute' || CASE WHEN ((wait_seconds // 60) % 60) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((wait_seconds // 1) % 60) > 0 THEN CAST(((wait_seconds // 1) % 60) AS VARCHAR) || ' second' || CASE WHEN ((wait_seconds // 1) % 60) <> 1 THEN 's' ELSE '' END END) END AS wait_label FROM s
