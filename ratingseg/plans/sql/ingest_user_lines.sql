WITH parsed AS (
    SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM user_lines
),
checked AS (
    SELECT line_no, f,
        CASE WHEN regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS u,
        coalesce(len(f) >= 5 AND regexp_matches(f[1], '^\s*[+-]?[0-9]+\s*$'), false) AS ok
    FROM parsed
)
SELECT line_no, CASE WHEN ok THEN u END AS user_id, CASE WHEN ok THEN f[2] END AS gender,
    CASE WHEN ok AND regexp_matches(f[3], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
    CASE WHEN ok AND regexp_matches(f[4], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS occupation,
    CASE WHEN ok THEN f[5] END AS zip_code, ok AS accepted
FROM checked
