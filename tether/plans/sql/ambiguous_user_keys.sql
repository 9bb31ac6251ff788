SELECT u.firstname, u.lastname, p.location, u.specialty, count(*) AS users, min(u.id) AS min_user_id
FROM app_user u JOIN user_practice p ON u.practice_id = p.id
GROUP BY u.firstname, u.lastname, p.location, u.specialty HAVING count(*) >= 2
