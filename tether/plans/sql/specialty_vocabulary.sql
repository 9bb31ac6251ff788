WITH t AS (
  SELECT specialty, 1 AS users, 0 AS vendor_rows FROM app_user
  UNION ALL SELECT specialty, 0, 1 FROM {vendor_records} v
)
SELECT specialty, sum(users)::BIGINT AS users, sum(vendor_rows)::BIGINT AS vendor_rows FROM t GROUP BY specialty
