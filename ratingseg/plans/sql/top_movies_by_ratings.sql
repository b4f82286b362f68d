WITH counted AS (
    SELECT movie_id, count(rating) AS num_ratings, avg(rating) AS avg_rating
    FROM ratings WHERE movie_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id
),
titles AS (
    SELECT movie_id, CASE WHEN count(DISTINCT coalesce(title, chr(0) || 'null')) = 1 THEN max(title) END AS title
    FROM movies GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, t.title, num_ratings, avg_rating
FROM counted JOIN titles t USING (movie_id) ORDER BY rank LIMIT 20
