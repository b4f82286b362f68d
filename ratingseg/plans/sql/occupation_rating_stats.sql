WITH usable_users AS (
    SELECT * FROM (SELECT DISTINCT * FROM users)
    WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) = 1)
)
SELECT u.occupation, count(DISTINCT u.user_id) AS num_users, count(r.rating) AS num_ratings, avg(r.rating) AS avg_rating
FROM usable_users u LEFT JOIN ratings r USING (user_id) GROUP BY u.occupation
