-- Sign-up outcome of each distinct registration request with the new serial
-- user ids, in DuckDB SQL over registration_requests and users.
WITH req AS (
  SELECT request_id, any_value(payload) AS payload
  FROM registration_requests GROUP BY request_id
),
fields AS (
  SELECT request_id,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_login') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_login') END AS user_login,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_password') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_password') END AS user_password,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_role') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_role') END AS user_role
  FROM req
),
pre AS (
  SELECT *,
         CASE WHEN user_login IS NULL OR user_password IS NULL
                   OR coalesce(user_role NOT IN ('admin', 'seller', 'customer'), true)
              THEN 'invalid_request'
              WHEN user_role = 'admin' THEN 'role_not_allowed'
              WHEN length(user_login) > 255 THEN 'value_too_long' END AS pre_status
  FROM fields
),
firsts AS (
  SELECT user_login, min(request_id) AS first_id FROM pre
  WHERE pre_status IS NULL GROUP BY user_login
),
decided AS (
  SELECT p.request_id, p.user_login, p.user_role,
         coalesce(p.pre_status,
                  CASE WHEN p.user_login IN (SELECT user_login FROM users)
                            OR p.request_id <> f.first_id THEN 'duplicate_login'
                       ELSE 'ok' END) AS status
  FROM pre p LEFT JOIN firsts f ON p.user_login = f.user_login
),
base AS (SELECT coalesce(max(user_id), 0) AS m FROM users)
SELECT request_id, status,
       CASE WHEN status = 'ok'
            THEN m + row_number() OVER (PARTITION BY status = 'ok' ORDER BY request_id) END
         AS user_id,
       user_login, user_role
FROM decided, base
