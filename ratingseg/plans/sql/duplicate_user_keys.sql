SELECT user_id, count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM users u2 WHERE u2.user_id = u.user_id)) AS distinct_records,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM users u2 WHERE u2.user_id = u.user_id)) > 1 AS conflicting
FROM users u GROUP BY user_id HAVING count(*) >= 2
