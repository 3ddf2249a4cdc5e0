-- Login uniqueness of each valid seller or customer sign-up, in DuckDB SQL
-- over registration_requests and users.
WITH req AS (
  SELECT request_id, any_value(payload) AS payload
  FROM registration_requests GROUP BY request_id
),
fields AS (
  SELECT request_id,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_login') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_login') END AS user_login,
         json_type(TRY_CAST(payload AS JSON), '$.user_password') = 'VARCHAR' AS has_password,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_role') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_role') END AS user_role
  FROM req
),
cand AS (
  SELECT request_id, user_login FROM fields
  WHERE user_login IS NOT NULL AND has_password AND user_role IN ('seller', 'customer')
),
firsts AS (SELECT user_login, min(request_id) AS first_id FROM cand GROUP BY user_login)
SELECT c.request_id, c.user_login,
       CASE WHEN c.user_login IN (SELECT user_login FROM users) OR c.request_id <> f.first_id
            THEN 'duplicate_login' ELSE 'ok' END AS status
FROM cand c JOIN firsts f ON c.user_login = f.user_login
