SELECT count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS n_movies,
       count(*) AS n_ratings
FROM ratings
