-- Login attempts per outcome status, in DuckDB SQL over login_attempts and users.
WITH req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc,
         any_value(password_ok) AS password_ok
  FROM login_attempts GROUP BY request_id
),
fields AS (
  SELECT request_id, password_ok,
         CASE WHEN json_type(doc, '$.user_login') = 'VARCHAR'
              THEN json_extract_string(doc, '$.user_login') END AS user_login,
         coalesce(json_type(doc, '$.user_password') = 'VARCHAR', false) AS has_password
  FROM req
),
logins AS (SELECT user_login, min(user_id) AS user_id FROM users GROUP BY user_login)
SELECT status, count(*) AS requests FROM (
  SELECT CASE WHEN f.user_login IS NULL OR NOT f.has_password THEN 'invalid_request'
              WHEN l.user_id IS NULL OR NOT coalesce(f.password_ok, false)
                THEN 'invalid_credentials'
              ELSE 'ok' END AS status
  FROM fields f LEFT JOIN logins l ON f.user_login = l.user_login)
GROUP BY status
