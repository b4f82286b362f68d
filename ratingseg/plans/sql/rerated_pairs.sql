SELECT user_id, movie_id, count(*) AS num_rows, count(DISTINCT rating) AS num_values,
    first(rating ORDER BY rated_at DESC, rating DESC NULLS LAST) AS latest_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id HAVING count(*) >= 2
