SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS num_rows,
    count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1 ORDER BY 1
