SELECT user_id, make_timestamp(min(rated_at) * 1000000) AS first_rated, make_timestamp(max(rated_at) * 1000000) AS last_rated,
    count(DISTINCT CAST(make_timestamp(rated_at * 1000000) AS DATE)) AS active_days, count(*) AS num_rows
FROM ratings GROUP BY user_id
