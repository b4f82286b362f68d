WITH usable_users AS (
    SELECT * FROM (SELECT DISTINCT * FROM users)
    WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) = 1)
),
usable_movies AS (
    SELECT * FROM (SELECT DISTINCT * FROM movies)
    WHERE movie_id IN (SELECT movie_id FROM (SELECT DISTINCT * FROM movies) GROUP BY movie_id HAVING count(*) = 1)
),
labels AS (
    SELECT occupation, row_number() OVER (ORDER BY count(*) DESC, occupation) - 1 AS idx
    FROM usable_users WHERE occupation IS NOT NULL GROUP BY occupation
),
indexed AS (
    SELECT u.*, CAST(coalesce(l.idx, (SELECT count(*) FROM labels)) AS DOUBLE) AS occupation_idx
    FROM usable_users u LEFT JOIN labels l USING (occupation)
),
rated AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.unknown, m.action, m.adventure, m.animation, m.childrens, m.comedy, m.crime, m.documentary, m.drama, m.fantasy, m.filmnoir, m.horror, m.musical, m.mystery, m.romance, m.scifi, m.thriller, m.war, m.western
    FROM ratings r LEFT JOIN usable_movies m ON r.movie_id = m.movie_id
),
profile AS (
    SELECT user_id, CAST(count(rating) AS DOUBLE) AS num_ratings, avg(rating) AS avg_rating,
        coalesce(stddev_samp(rating), 0.0) AS std_rating,
        CAST(min(rating) AS DOUBLE) AS min_rating, CAST(max(rating) AS DOUBLE) AS max_rating,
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
),
demo AS (
    SELECT user_id, CAST(age AS DOUBLE) AS age, CASE WHEN gender = 'F' THEN 1.0 ELSE 0.0 END AS gender_num, occupation_idx
    FROM indexed
),
features AS (
    SELECT user_id, num_ratings, avg_rating, std_rating, min_rating, max_rating, age, gender_num, occupation_idx, pref_unknown, pref_action, pref_adventure, pref_animation, pref_childrens, pref_comedy, pref_crime, pref_documentary, pref_drama, pref_fantasy, pref_filmnoir, pref_horror, pref_musical, pref_mystery, pref_romance, pref_scifi, pref_thriller, pref_war, pref_western FROM profile JOIN demo USING (user_id)
),
kept AS (SELECT * FROM features WHERE num_ratings IS NOT NULL AND avg_rating IS NOT NULL AND std_rating IS NOT NULL AND min_rating IS NOT NULL AND max_rating IS NOT NULL AND age IS NOT NULL AND gender_num IS NOT NULL AND occupation_idx IS NOT NULL AND pref_unknown IS NOT NULL AND pref_action IS NOT NULL AND pref_adventure IS NOT NULL AND pref_animation IS NOT NULL AND pref_childrens IS NOT NULL AND pref_comedy IS NOT NULL AND pref_crime IS NOT NULL AND pref_documentary IS NOT NULL AND pref_drama IS NOT NULL AND pref_fantasy IS NOT NULL AND pref_filmnoir IS NOT NULL AND pref_horror IS NOT NULL AND pref_musical IS NOT NULL AND pref_mystery IS NOT NULL AND pref_romance IS NOT NULL AND pref_scifi IS NOT NULL AND pref_thriller IS NOT NULL AND pref_war IS NOT NULL AND pref_western IS NOT NULL)
SELECT user_id, [num_ratings, avg_rating, std_rating, min_rating, max_rating, age, gender_num, occupation_idx, pref_unknown, pref_action, pref_adventure, pref_animation, pref_childrens, pref_comedy, pref_crime, pref_documentary, pref_drama, pref_fantasy, pref_filmnoir, pref_horror, pref_musical, pref_mystery, pref_romance, pref_scifi, pref_thriller, pref_war, pref_western] AS features FROM kept
