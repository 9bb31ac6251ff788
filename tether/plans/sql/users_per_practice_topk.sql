WITH c AS (
  SELECT u.practice_id, p.location, count(*) AS users
  FROM app_user u JOIN user_practice p ON u.practice_id = p.id GROUP BY u.practice_id, p.location
)
SELECT CAST(row_number() OVER (ORDER BY users DESC, practice_id) AS INTEGER) AS rank, practice_id, location, users
FROM c ORDER BY users DESC, practice_id LIMIT 20
