-- Account named by each distinct login attempt, in DuckDB SQL over
-- login_attempts and users.
WITH req AS (
  SELECT request_id, any_value(payload) AS payload FROM login_attempts GROUP BY request_id
),
fields AS (
  SELECT request_id,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_login') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_login') END AS user_login
  FROM req
)
SELECT f.request_id, f.user_login, u.user_id, u.user_role
FROM fields f LEFT JOIN users u ON f.user_login = u.user_login
