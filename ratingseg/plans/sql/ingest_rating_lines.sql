WITH parsed AS (
    SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM rating_lines
),
typed AS (
    SELECT line_no,
        CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS u,
        CASE WHEN regexp_matches(f[2], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS m,
        CASE WHEN regexp_matches(f[3], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS r,
        CASE WHEN regexp_matches(f[4], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS t,
        len(f) AS nf
    FROM parsed
),
checked AS (
    SELECT *, coalesce(nf >= 4 AND u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL AND t IS NOT NULL, false) AS ok FROM typed
)
SELECT line_no, CASE WHEN ok THEN u END AS user_id, CASE WHEN ok THEN m END AS movie_id,
    CASE WHEN ok THEN r END AS rating, CASE WHEN ok THEN t END AS rated_at, ok AS accepted
FROM checked
