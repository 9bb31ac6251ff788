WITH s AS (
  SELECT id, CAST(trunc((epoch_us(TIMESTAMP '2017-02-02 00:00:00') - epoch_us(last_active_date)) / 1000000.0) AS BIGINT) AS idle_seconds
  FROM app_user
)
SELECT id, idle_seconds, CASE WHEN idle_seconds >= 0 THEN concat_ws(', ', CASE WHEN (idle_seconds // 604800) > 0 THEN CAST((idle_seconds // 604800) AS VARCHAR) || ' week' || CASE WHEN (idle_seconds // 604800) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((idle_seconds // 86400) % 7) > 0 THEN CAST(((idle_seconds // 86400) % 7) AS VARCHAR) || ' day' || CASE WHEN ((idle_seconds // 86400) % 7) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((idle_seconds // 3600) % 24) > 0 THEN CAST(((idle_seconds // 3600) % 24) AS VARCHAR) || ' hour' || CASE WHEN ((idle_seconds // 3600) % 24) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((idle_seconds // 60) % 60) > 0 THEN CAST(((idle_seconds // 60) % 60) AS VARCHAR) || ' minute' || CASE WHEN ((idle_seconds // 60) % 60) <> 1 THEN 's' ELSE '' END END, CASE WHEN ((idle_seconds // 1) % 60) > 0 THEN CAST(((idle_seconds // 1) % 60) AS VARCHAR) || ' second' || CASE WHEN ((idle_seconds // 1) % 60) <> 1 THEN 's' ELSE '' END END) END AS idle_label FROM s
