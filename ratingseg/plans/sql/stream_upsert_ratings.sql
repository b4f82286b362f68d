SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id
