SELECT gender, count(*) AS num_users FROM users GROUP BY gender ORDER BY gender NULLS FIRST
