SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN movie_id IS NULL THEN 'null_movie'
         WHEN rating IS NULL THEN 'null_rating'
         WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
         WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
         WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
FROM ratings
