WITH t AS (
  SELECT location, 1 AS practices, 0 AS users, 0 AS vendor_rows FROM user_practice
  UNION ALL SELECT p.location, 0, 1, 0 FROM app_user u JOIN user_practice p ON u.practice_id = p.id
  UNION ALL SELECT practice_location, 0, 0, 1 FROM {vendor_records} v
)
SELECT location, sum(practices)::BIGINT AS practices, sum(users)::BIGINT AS users,
       sum(vendor_rows)::BIGINT AS vendor_rows
FROM t GROUP BY location
