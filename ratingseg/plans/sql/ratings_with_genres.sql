WITH usable_movies AS (
    SELECT * FROM (SELECT DISTINCT * FROM movies)
    WHERE movie_id IN (SELECT movie_id FROM (SELECT DISTINCT * FROM movies) GROUP BY movie_id HAVING count(*) = 1)
),
rated AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.unknown, m.action, m.adventure, m.animation, m.childrens, m.comedy, m.crime, m.documentary, m.drama, m.fantasy, m.filmnoir, m.horror, m.musical, m.mystery, m.romance, m.scifi, m.thriller, m.war, m.western
    FROM ratings r LEFT JOIN usable_movies m ON r.movie_id = m.movie_id
)
SELECT * FROM rated
