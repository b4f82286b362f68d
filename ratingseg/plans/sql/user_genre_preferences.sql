WITH usable_movies AS (
    SELECT * FROM (SELECT DISTINCT * FROM movies)
    WHERE movie_id IN (SELECT movie_id FROM (SELECT DISTINCT * FROM movies) GROUP BY movie_id HAVING count(*) = 1)
),
rated AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.unknown, m.action, m.adventure, m.animation, m.childrens, m.comedy, m.crime, m.documentary, m.drama, m.fantasy, m.filmnoir, m.horror, m.musical, m.mystery, m.romance, m.scifi, m.thriller, m.war, m.western
    FROM ratings r LEFT JOIN usable_movies m ON r.movie_id = m.movie_id
)
SELECT user_id,
        coalesce(avg(CASE WHEN unknown = 1 THEN rating END), 0.0) AS pref_unknown,
        coalesce(avg(CASE WHEN action = 1 THEN rating END), 0.0) AS pref_action,
        coalesce(avg(CASE WHEN adventure = 1 THEN rating END), 0.0) AS pref_adventure,
        coalesce(avg(CASE WHEN animation = 1 THEN rating END), 0.0) AS pref_animation,
        coalesce(avg(CASE WHEN childrens = 1 THEN rating END), 0.0) AS pref_childrens,
        coalesce(avg(CASE WHEN comedy = 1 THEN rating END), 0.0) AS pref_comedy,
        coalesce(avg(CASE WHEN crime = 1 THEN rating END), 0.0) AS pref_crime,
        coalesce(avg(CASE WHEN documentary = 1 THEN rating END), 0.0) AS pref_documentary,
        coalesce(avg(CASE WHEN drama = 1 THEN rating END), 0.0) AS pref_drama,
        coalesce(avg(CASE WHEN fantasy = 1 THEN rating END), 0.0) AS pref_fantasy,
        coalesce(avg(CASE WHEN filmnoir = 1 THEN rating END), 0.0) AS pref_filmnoir,
        coalesce(avg(CASE WHEN horror = 1 THEN rating END), 0.0) AS pref_horror,
        coalesce(avg(CASE WHEN musical = 1 THEN rating END), 0.0) AS pref_musical,
        coalesce(avg(CASE WHEN mystery = 1 THEN rating END), 0.0) AS pref_mystery,
        coalesce(avg(CASE WHEN romance = 1 THEN rating END), 0.0) AS pref_romance,
        coalesce(avg(CASE WHEN scifi = 1 THEN rating END), 0.0) AS pref_scifi,
        coalesce(avg(CASE WHEN thriller = 1 THEN rating END), 0.0) AS pref_thriller,
        coalesce(avg(CASE WHEN war = 1 THEN rating END), 0.0) AS pref_war,
        coalesce(avg(CASE WHEN western = 1 THEN rating END), 0.0) AS pref_western
FROM rated GROUP BY user_id
