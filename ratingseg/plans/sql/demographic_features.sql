WITH usable_users AS (
    SELECT * FROM (SELECT DISTINCT * FROM users)
    WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) = 1)
),
labels AS (
    SELECT occupation, row_number() OVER (ORDER BY count(*) DESC, occupation) - 1 AS idx
    FROM usable_users WHERE occupation IS NOT NULL GROUP BY occupation
),
indexed AS (
    SELECT u.*, CAST(coalesce(l.idx, (SELECT count(*) FROM labels)) AS DOUBLE) AS occupation_idx
    FROM usable_users u LEFT JOIN labels l USING (occupation)
)
SELECT user_id, CAST(age AS DOUBLE) AS age, CASE WHEN gender = 'F' THEN 1.0 ELSE 0.0 END AS gender_num, occupation_idx
FROM indexed
