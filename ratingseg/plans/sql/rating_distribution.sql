SELECT rating, count(*) AS num_rows FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
