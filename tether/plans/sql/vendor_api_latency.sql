WITH r AS (SELECT DISTINCT page, fetched_at, status FROM vendor_page),
a AS (
  SELECT r.*, (SELECT max(q.requested_at) FROM vendor_request q WHERE q.page = r.page AND q.requested_at <= r.fetched_at) AS asked,
         (SELECT max(e.fetched_at) FROM r e WHERE e.page = r.page AND e.fetched_at < r.fetched_at) AS before
  FROM r
), m AS (
  SELECT status, CASE WHEN asked IS NOT NULL AND (before IS NULL OR asked > before)
                      THEN (epoch_us(fetched_at) - epoch_us(asked)) // 1000 END AS ms
  FROM a
)
SELECT status, count(*) AS responses, count(ms) AS timed, quantile_disc(ms, 0.5) AS p50_ms,
       quantile_disc(ms, 0.95) AS p95_ms, quantile_disc(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM m GROUP BY status
