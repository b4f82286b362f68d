SELECT user_id, gender, CASE WHEN gender = 'F' THEN 1.0 ELSE 0.0 END AS gender_num FROM users
