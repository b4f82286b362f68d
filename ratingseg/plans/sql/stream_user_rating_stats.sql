SELECT user_id, CAST(count(rating) AS DOUBLE) AS num_ratings, avg(rating) AS avg_rating,
        coalesce(stddev_samp(rating), 0.0) AS std_rating,
        CAST(min(rating) AS DOUBLE) AS min_rating, CAST(max(rating) AS DOUBLE) AS max_rating
FROM ratings GROUP BY user_id
