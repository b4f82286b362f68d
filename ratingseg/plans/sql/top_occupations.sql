SELECT CAST(row_number() OVER (ORDER BY num_users DESC, occupation NULLS LAST) AS INTEGER) AS rank, occupation, num_users
FROM (SELECT occupation, count(*) AS num_users FROM users GROUP BY occupation)
ORDER BY rank LIMIT 10
