SELECT user_id, movie_id, rating, rated_at, missing_user, missing_movie FROM (
    SELECT r.*, user_id NOT IN (SELECT user_id FROM users) AS missing_user,
        (movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) AS missing_movie
    FROM ratings r
) WHERE missing_user OR missing_movie
