WITH l AS (SELECT create_date, row_number() OVER (ORDER BY create_date) AS n FROM (SELECT DISTINCT create_date FROM vendor_user_load)),
k AS (SELECT DISTINCT id, user_id, n FROM vendor_user_load JOIN l USING (create_date)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY id, user_id ORDER BY n) AS run FROM k),
g AS (SELECT id, user_id, min(n) AS a, max(n) AS b, count(*) AS loads FROM r GROUP BY id, user_id, run)
SELECT id, user_id, f.create_date AS valid_from, t.create_date AS valid_to, loads
FROM g JOIN l f ON f.n = a LEFT JOIN l t ON t.n = b + 1
