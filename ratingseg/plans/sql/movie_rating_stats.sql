SELECT movie_id, count(rating) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating,
    stddev_samp(rating) AS std_rating, movie_id IN (SELECT movie_id FROM movies) AS in_catalog
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
