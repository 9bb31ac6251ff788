WITH t AS (SELECT DISTINCT page, fetched_at, status FROM vendor_page)
SELECT page, row_number() OVER w AS attempt, status, fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM t WINDOW w AS (PARTITION BY page ORDER BY fetched_at)
