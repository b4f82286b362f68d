SELECT CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, count(*) AS num_rows, count(DISTINCT user_id) AS num_users
FROM ratings GROUP BY 1
