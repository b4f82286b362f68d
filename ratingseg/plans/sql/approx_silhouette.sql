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
kept AS (SELECT * FROM features WHERE num_ratings IS NOT NULL AND avg_rating IS NOT NULL AND std_rating IS NOT NULL AND min_rating IS NOT NULL AND max_rating IS NOT NULL AND age IS NOT NULL AND gender_num IS NOT NULL AND occupation_idx IS NOT NULL AND pref_unknown IS NOT NULL AND pref_action IS NOT NULL AND pref_adventure IS NOT NULL AND pref_animation IS NOT NULL AND pref_childrens IS NOT NULL AND pref_comedy IS NOT NULL AND pref_crime IS NOT NULL AND pref_documentary IS NOT NULL AND pref_drama IS NOT NULL AND pref_fantasy IS NOT NULL AND pref_filmnoir IS NOT NULL AND pref_horror IS NOT NULL AND pref_musical IS NOT NULL AND pref_mystery IS NOT NULL AND pref_romance IS NOT NULL AND pref_scifi IS NOT NULL AND pref_thriller IS NOT NULL AND pref_war IS NOT NULL AND pref_western IS NOT NULL),
moments AS (SELECT avg(num_ratings) AS m_num_ratings, stddev_samp(num_ratings) AS s_num_ratings, avg(avg_rating) AS m_avg_rating, stddev_samp(avg_rating) AS s_avg_rating, avg(std_rating) AS m_std_rating, stddev_samp(std_rating) AS s_std_rating, avg(min_rating) AS m_min_rating, stddev_samp(min_rating) AS s_min_rating, avg(max_rating) AS m_max_rating, stddev_samp(max_rating) AS s_max_rating, avg(age) AS m_age, stddev_samp(age) AS s_age, avg(gender_num) AS m_gender_num, stddev_samp(gender_num) AS s_gender_num, avg(occupation_idx) AS m_occupation_idx, stddev_samp(occupation_idx) AS s_occupation_idx, avg(pref_unknown) AS m_pref_unknown, stddev_samp(pref_unknown) AS s_pref_unknown, avg(pref_action) AS m_pref_action, stddev_samp(pref_action) AS s_pref_action, avg(pref_adventure) AS m_pref_adventure, stddev_samp(pref_adventure) AS s_pref_adventure, avg(pref_animation) AS m_pref_animation, stddev_samp(pref_animation) AS s_pref_animation, avg(pref_childrens) AS m_pref_childrens, stddev_samp(pref_childrens) AS s_pref_childrens, avg(pref_comedy) AS m_pref_comedy, stddev_samp(pref_comedy) AS s_pref_comedy, avg(pref_crime) AS m_pref_crime, stddev_samp(pref_crime) AS s_pref_crime, avg(pref_documentary) AS m_pref_documentary, stddev_samp(pref_documentary) AS s_pref_documentary, avg(pref_drama) AS m_pref_drama, stddev_samp(pref_drama) AS s_pref_drama, avg(pref_fantasy) AS m_pref_fantasy, stddev_samp(pref_fantasy) AS s_pref_fantasy, avg(pref_filmnoir) AS m_pref_filmnoir, stddev_samp(pref_filmnoir) AS s_pref_filmnoir, avg(pref_horror) AS m_pref_horror, stddev_samp(pref_horror) AS s_pref_horror, avg(pref_musical) AS m_pref_musical, stddev_samp(pref_musical) AS s_pref_musical, avg(pref_mystery) AS m_pref_mystery, stddev_samp(pref_mystery) AS s_pref_mystery, avg(pref_romance) AS m_pref_romance, stddev_samp(pref_romance) AS s_pref_romance, avg(pref_scifi) AS m_pref_scifi, stddev_samp(pref_scifi) AS s_pref_scifi, avg(pref_thriller) AS m_pref_thriller, stddev_samp(pref_thriller) AS s_pref_thriller, avg(pref_war) AS m_pref_war, stddev_samp(pref_war) AS s_pref_war, avg(pref_western) AS m_pref_western, stddev_samp(pref_western) AS s_pref_western FROM kept),
z AS (SELECT kept.*, CASE WHEN s_num_ratings IS NULL OR s_num_ratings = 0 THEN 0.0 ELSE (num_ratings - m_num_ratings) / s_num_ratings END AS z_num_ratings, CASE WHEN s_avg_rating IS NULL OR s_avg_rating = 0 THEN 0.0 ELSE (avg_rating - m_avg_rating) / s_avg_rating END AS z_avg_rating, CASE WHEN s_std_rating IS NULL OR s_std_rating = 0 THEN 0.0 ELSE (std_rating - m_std_rating) / s_std_rating END AS z_std_rating, CASE WHEN s_min_rating IS NULL OR s_min_rating = 0 THEN 0.0 ELSE (min_rating - m_min_rating) / s_min_rating END AS z_min_rating, CASE WHEN s_max_rating IS NULL OR s_max_rating = 0 THEN 0.0 ELSE (max_rating - m_max_rating) / s_max_rating END AS z_max_rating, CASE WHEN s_age IS NULL OR s_age = 0 THEN 0.0 ELSE (age - m_age) / s_age END AS z_age, CASE WHEN s_gender_num IS NULL OR s_gender_num = 0 THEN 0.0 ELSE (gender_num - m_gender_num) / s_gender_num END AS z_gender_num, CASE WHEN s_occupation_idx IS NULL OR s_occupation_idx = 0 THEN 0.0 ELSE (occupation_idx - m_occupation_idx) / s_occupation_idx END AS z_occupation_idx, CASE WHEN s_pref_unknown IS NULL OR s_pref_unknown = 0 THEN 0.0 ELSE (pref_unknown - m_pref_unknown) / s_pref_unknown END AS z_pref_unknown, CASE WHEN s_pref_action IS NULL OR s_pref_action = 0 THEN 0.0 ELSE (pref_action - m_pref_action) / s_pref_action END AS z_pref_action, CASE WHEN s_pref_adventure IS NULL OR s_pref_adventure = 0 THEN 0.0 ELSE (pref_adventure - m_pref_adventure) / s_pref_adventure END AS z_pref_adventure, CASE WHEN s_pref_animation IS NULL OR s_pref_animation = 0 THEN 0.0 ELSE (pref_animation - m_pref_animation) / s_pref_animation END AS z_pref_animation, CASE WHEN s_pref_childrens IS NULL OR s_pref_childrens = 0 THEN 0.0 ELSE (pref_childrens - m_pref_childrens) / s_pref_childrens END AS z_pref_childrens, CASE WHEN s_pref_comedy IS NULL OR s_pref_comedy = 0 THEN 0.0 ELSE (pref_comedy - m_pref_comedy) / s_pref_comedy END AS z_pref_comedy, CASE WHEN s_pref_crime IS NULL OR s_pref_crime = 0 THEN 0.0 ELSE (pref_crime - m_pref_crime) / s_pref_crime END AS z_pref_crime, CASE WHEN s_pref_documentary IS NULL OR s_pref_documentary = 0 THEN 0.0 ELSE (pref_documentary - m_pref_documentary) / s_pref_documentary END AS z_pref_documentary, CASE WHEN s_pref_drama IS NULL OR s_pref_drama = 0 THEN 0.0 ELSE (pref_drama - m_pref_drama) / s_pref_drama END AS z_pref_drama, CASE WHEN s_pref_fantasy IS NULL OR s_pref_fantasy = 0 THEN 0.0 ELSE (pref_fantasy - m_pref_fantasy) / s_pref_fantasy END AS z_pref_fantasy, CASE WHEN s_pref_filmnoir IS NULL OR s_pref_filmnoir = 0 THEN 0.0 ELSE (pref_filmnoir - m_pref_filmnoir) / s_pref_filmnoir END AS z_pref_filmnoir, CASE WHEN s_pref_horror IS NULL OR s_pref_horror = 0 THEN 0.0 ELSE (pref_horror - m_pref_horror) / s_pref_horror END AS z_pref_horror, CASE WHEN s_pref_musical IS NULL OR s_pref_musical = 0 THEN 0.0 ELSE (pref_musical - m_pref_musical) / s_pref_musical END AS z_pref_musical, CASE WHEN s_pref_mystery IS NULL OR s_pref_mystery = 0 THEN 0.0 ELSE (pref_mystery - m_pref_mystery) / s_pref_mystery END AS z_pref_mystery, CASE WHEN s_pref_romance IS NULL OR s_pref_romance = 0 THEN 0.0 ELSE (pref_romance - m_pref_romance) / s_pref_romance END AS z_pref_romance, CASE WHEN s_pref_scifi IS NULL OR s_pref_scifi = 0 THEN 0.0 ELSE (pref_scifi - m_pref_scifi) / s_pref_scifi END AS z_pref_scifi, CASE WHEN s_pref_thriller IS NULL OR s_pref_thriller = 0 THEN 0.0 ELSE (pref_thriller - m_pref_thriller) / s_pref_thriller END AS z_pref_thriller, CASE WHEN s_pref_war IS NULL OR s_pref_war = 0 THEN 0.0 ELSE (pref_war - m_pref_war) / s_pref_war END AS z_pref_war, CASE WHEN s_pref_western IS NULL OR s_pref_western = 0 THEN 0.0 ELSE (pref_western - m_pref_western) / s_pref_western END AS z_pref_western FROM kept, moments),
cent AS (SELECT row_number() OVER (ORDER BY user_id) - 1 AS cluster, z_num_ratings AS c_num_ratings, z_avg_rating AS c_avg_rating, z_std_rating AS c_std_rating, z_min_rating AS c_min_rating, z_max_rating AS c_max_rating, z_age AS c_age, z_gender_num AS c_gender_num, z_occupation_idx AS c_occupation_idx, z_pref_unknown AS c_pref_unknown, z_pref_action AS c_pref_action, z_pref_adventure AS c_pref_adventure, z_pref_animation AS c_pref_animation, z_pref_childrens AS c_pref_childrens, z_pref_comedy AS c_pref_comedy, z_pref_crime AS c_pref_crime, z_pref_documentary AS c_pref_documentary, z_pref_drama AS c_pref_drama, z_pref_fantasy AS c_pref_fantasy, z_pref_filmnoir AS c_pref_filmnoir, z_pref_horror AS c_pref_horror, z_pref_musical AS c_pref_musical, z_pref_mystery AS c_pref_mystery, z_pref_romance AS c_pref_romance, z_pref_scifi AS c_pref_scifi, z_pref_thriller AS c_pref_thriller, z_pref_war AS c_pref_war, z_pref_western AS c_pref_western FROM (SELECT * FROM z ORDER BY user_id LIMIT 5)),
dist AS (SELECT z.user_id, cent.cluster, (z.z_num_ratings - cent.c_num_ratings) * (z.z_num_ratings - cent.c_num_ratings) + (z.z_avg_rating - cent.c_avg_rating) * (z.z_avg_rating - cent.c_avg_rating) + (z.z_std_rating - cent.c_std_rating) * (z.z_std_rating - cent.c_std_rating) + (z.z_min_rating - cent.c_min_rating) * (z.z_min_rating - cent.c_min_rating) + (z.z_max_rating - cent.c_max_rating) * (z.z_max_rating - cent.c_max_rating) + (z.z_age - cent.c_age) * (z.z_age - cent.c_age) + (z.z_gender_num - cent.c_gender_num) * (z.z_gender_num - cent.c_gender_num) + (z.z_occupation_idx - cent.c_occupation_idx) * (z.z_occupation_idx - cent.c_occupation_idx) + (z.z_pref_unknown - cent.c_pref_unknown) * (z.z_pref_unknown - cent.c_pref_unknown) + (z.z_pref_action - cent.c_pref_action) * (z.z_pref_action - cent.c_pref_action) + (z.z_pref_adventure - cent.c_pref_adventure) * (z.z_pref_adventure - cent.c_pref_adventure) + (z.z_pref_animation - cent.c_pref_animation) * (z.z_pref_animation - cent.c_pref_animation) + (z.z_pref_childrens - cent.c_pref_childrens) * (z.z_pref_childrens - cent.c_pref_childrens) + (z.z_pref_comedy - cent.c_pref_comedy) * (z.z_pref_comedy - cent.c_pref_comedy) + (z.z_pref_crime - cent.c_pref_crime) * (z.z_pref_crime - cent.c_pref_crime) + (z.z_pref_documentary - cent.c_pref_documentary) * (z.z_pref_documentary - cent.c_pref_documentary) + (z.z_pref_drama - cent.c_pref_drama) * (z.z_pref_drama - cent.c_pref_drama) + (z.z_pref_fantasy - cent.c_pref_fantasy) * (z.z_pref_fantasy - cent.c_pref_fantasy) + (z.z_pref_filmnoir - cent.c_pref_filmnoir) * (z.z_pref_filmnoir - cent.c_pref_filmnoir) + (z.z_pref_horror - cent.c_pref_horror) * (z.z_pref_horror - cent.c_pref_horror) + (z.z_pref_musical - cent.c_pref_musical) * (z.z_pref_musical - cent.c_pref_musical) + (z.z_pref_mystery - cent.c_pref_mystery) * (z.z_pref_mystery - cent.c_pref_mystery) + (z.z_pref_romance - cent.c_pref_romance) * (z.z_pref_romance - cent.c_pref_romance) + (z.z_pref_scifi - cent.c_pref_scifi) * (z.z_pref_scifi - cent.c_pref_scifi) + (z.z_pref_thriller - cent.c_pref_thriller) * (z.z_pref_thriller - cent.c_pref_thriller) + (z.z_pref_war - cent.c_pref_war) * (z.z_pref_war - cent.c_pref_war) + (z.z_pref_western - cent.c_pref_western) * (z.z_pref_western - cent.c_pref_western) AS d FROM z, cent),
assigned AS (SELECT user_id, CAST(cluster AS INTEGER) AS cluster, d AS distance FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, cluster) AS rn FROM dist) WHERE rn = 1),
za AS (SELECT z.*, a.cluster FROM z JOIN assigned a USING (user_id)),
cs AS (SELECT cluster, count(*) AS n, avg(z_num_ratings) AS m_num_ratings, avg(z_avg_rating) AS m_avg_rating, avg(z_std_rating) AS m_std_rating, avg(z_min_rating) AS m_min_rating, avg(z_max_rating) AS m_max_rating, avg(z_age) AS m_age, avg(z_gender_num) AS m_gender_num, avg(z_occupation_idx) AS m_occupation_idx, avg(z_pref_unknown) AS m_pref_unknown, avg(z_pref_action) AS m_pref_action, avg(z_pref_adventure) AS m_pref_adventure, avg(z_pref_animation) AS m_pref_animation, avg(z_pref_childrens) AS m_pref_childrens, avg(z_pref_comedy) AS m_pref_comedy, avg(z_pref_crime) AS m_pref_crime, avg(z_pref_documentary) AS m_pref_documentary, avg(z_pref_drama) AS m_pref_drama, avg(z_pref_fantasy) AS m_pref_fantasy, avg(z_pref_filmnoir) AS m_pref_filmnoir, avg(z_pref_horror) AS m_pref_horror, avg(z_pref_musical) AS m_pref_musical, avg(z_pref_mystery) AS m_pref_mystery, avg(z_pref_romance) AS m_pref_romance, avg(z_pref_scifi) AS m_pref_scifi, avg(z_pref_thriller) AS m_pref_thriller, avg(z_pref_war) AS m_pref_war, avg(z_pref_western) AS m_pref_western, avg(z_num_ratings * z_num_ratings + z_avg_rating * z_avg_rating + z_std_rating * z_std_rating + z_min_rating * z_min_rating + z_max_rating * z_max_rating + z_age * z_age + z_gender_num * z_gender_num + z_occupation_idx * z_occupation_idx + z_pref_unknown * z_pref_unknown + z_pref_action * z_pref_action + z_pref_adventure * z_pref_adventure + z_pref_animation * z_pref_animation + z_pref_childrens * z_pref_childrens + z_pref_comedy * z_pref_comedy + z_pref_crime * z_pref_crime + z_pref_documentary * z_pref_documentary + z_pref_drama * z_pref_drama + z_pref_fantasy * z_pref_fantasy + z_pref_filmnoir * z_pref_filmnoir + z_pref_horror * z_pref_horror + z_pref_musical * z_pref_musical + z_pref_mystery * z_pref_mystery + z_pref_romance * z_pref_romance + z_pref_scifi * z_pref_scifi + z_pref_thriller * z_pref_thriller + z_pref_war * z_pref_war + z_pref_western * z_pref_western) AS nn FROM za GROUP BY cluster),
dd AS (
    SELECT za.user_id, za.cluster AS own, cs.cluster, cs.n,
        (za.z_num_ratings * za.z_num_ratings + za.z_avg_rating * za.z_avg_rating + za.z_std_rating * za.z_std_rating + za.z_min_rating * za.z_min_rating + za.z_max_rating * za.z_max_rating + za.z_age * za.z_age + za.z_gender_num * za.z_gender_num + za.z_occupation_idx * za.z_occupation_idx + za.z_pref_unknown * za.z_pref_unknown + za.z_pref_action * za.z_pref_action + za.z_pref_adventure * za.z_pref_adventure + za.z_pref_animation * za.z_pref_animation + za.z_pref_childrens * za.z_pref_childrens + za.z_pref_comedy * za.z_pref_comedy + za.z_pref_crime * za.z_pref_crime + za.z_pref_documentary * za.z_pref_documentary + za.z_pref_drama * za.z_pref_drama + za.z_pref_fantasy * za.z_pref_fantasy + za.z_pref_filmnoir * za.z_pref_filmnoir + za.z_pref_horror * za.z_pref_horror + za.z_pref_musical * za.z_pref_musical + za.z_pref_mystery * za.z_pref_mystery + za.z_pref_romance * za.z_pref_romance + za.z_pref_scifi * za.z_pref_scifi + za.z_pref_thriller * za.z_pref_thriller + za.z_pref_war * za.z_pref_war + za.z_pref_western * za.z_pref_western) - 2.0 * (za.z_num_ratings * cs.m_num_ratings + za.z_avg_rating * cs.m_avg_rating + za.z_std_rating * cs.m_std_rating + za.z_min_rating * cs.m_min_rating + za.z_max_rating * cs.m_max_rating + za.z_age * cs.m_age + za.z_gender_num * cs.m_gender_num + za.z_occupation_idx * cs.m_occupation_idx + za.z_pref_unknown * cs.m_pref_unknown + za.z_pref_action * cs.m_pref_action + za.z_pref_adventure * cs.m_pref_adventure + za.z_pref_animation * cs.m_pref_animation + za.z_pref_childrens * cs.m_pref_childrens + za.z_pref_comedy * cs.m_pref_comedy + za.z_pref_crime * cs.m_pref_crime + za.z_pref_documentary * cs.m_pref_documentary + za.z_pref_drama * cs.m_pref_drama + za.z_pref_fantasy * cs.m_pref_fantasy + za.z_pref_filmnoir * cs.m_pref_filmnoir + za.z_pref_horror * cs.m_pref_horror + za.z_pref_musical * cs.m_pref_musical + za.z_pref_mystery * cs.m_pref_mystery + za.z_pref_romance * cs.m_pref_romance + za.z_pref_scifi * cs.m_pref_scifi + za.z_pref_thriller * cs.m_pref_thriller + za.z_pref_war * cs.m_pref_war + za.z_pref_western * cs.m_pref_western) + cs.nn AS d
    FROM za, cs
),
per_user AS (
    SELECT user_id, max(own) AS cluster, max(CASE WHEN cluster = own THEN n END) AS n_own,
        max(CASE WHEN cluster = own THEN d END) AS d_own, min(CASE WHEN cluster <> own THEN d END) AS b
    FROM dd GROUP BY user_id
),
sil AS (
    SELECT user_id, cluster, n_own,
        CASE WHEN n_own = 1 THEN 0.0
             WHEN greatest(d_own * n_own / (n_own - 1), b) <= 0 THEN 0.0
             ELSE (b - d_own * n_own / (n_own - 1)) / greatest(d_own * n_own / (n_own - 1), b) END AS s
    FROM per_user
)
SELECT 5 AS k, avg(s) AS silhouette_est FROM sil
