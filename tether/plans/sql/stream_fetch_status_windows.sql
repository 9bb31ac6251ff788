SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, status, count(*) AS responses
FROM vendor_page GROUP BY 1, 2
