SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
