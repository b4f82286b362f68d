SELECT user_id, count(*) AS records FROM users
WHERE user_id NOT IN (SELECT user_id FROM ratings) GROUP BY user_id
