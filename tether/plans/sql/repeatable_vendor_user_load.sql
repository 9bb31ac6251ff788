WITH linkable AS (
  SELECT u.id AS user_id, u.firstname, u.lastname, u.specialty, p.location FROM app_user u JOIN user_practice p ON u.practice_id = p.id
), rows_of_loads AS (
  SELECT create_date, user_id FROM vendor_user_load
  UNION ALL
  SELECT TIMESTAMP '2017-02-02 10:00:00', u.user_id
  FROM {vendor_records} v
  LEFT JOIN linkable u
    ON v.firstname IS NOT DISTINCT FROM u.firstname AND v.lastname IS NOT DISTINCT FROM u.lastname
   AND v.practice_location IS NOT DISTINCT FROM u.location AND v.specialty IS NOT DISTINCT FROM u.specialty
)
SELECT create_date, count(*) AS row_count, count(user_id) AS matches FROM rows_of_loads GROUP BY create_date
