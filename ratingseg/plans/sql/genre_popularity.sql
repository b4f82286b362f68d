WITH usable_movies AS (
    SELECT * FROM (SELECT DISTINCT * FROM movies)
    WHERE movie_id IN (SELECT movie_id FROM (SELECT DISTINCT * FROM movies) GROUP BY movie_id HAVING count(*) = 1)
),
rated AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.unknown, m.action, m.adventure, m.animation, m.childrens, m.comedy, m.crime, m.documentary, m.drama, m.fantasy, m.filmnoir, m.horror, m.musical, m.mystery, m.romance, m.scifi, m.thriller, m.war, m.western
    FROM ratings r LEFT JOIN usable_movies m ON r.movie_id = m.movie_id
)
SELECT 'unknown' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE unknown = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'action' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE action = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'adventure' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE adventure = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'animation' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE animation = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'childrens' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE childrens = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'comedy' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE comedy = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'crime' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE crime = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'documentary' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE documentary = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'drama' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE drama = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'fantasy' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE fantasy = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'filmnoir' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE filmnoir = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'horror' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE horror = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'musical' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE musical = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'mystery' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE mystery = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'romance' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE romance = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'scifi' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE scifi = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'thriller' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE thriller = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'war' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE war = 1 AND rating IS NOT NULL
UNION ALL
SELECT 'western' AS genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users, avg(rating) AS avg_rating FROM rated WHERE western = 1 AND rating IS NOT NULL
