-- Status of every request of each stage of sign-up, login, purchase and logout,
-- each stage on the tables the stages before it updated, in DuckDB SQL over
-- registration_requests, login_attempts, purchase_requests, logout_requests,
-- users, sessions and products.  New sessions have random tokens that no
-- purchase or logout request can name, so those stages see the stored
-- sessions' tokens; the purchase stage sees the users added by sign-up.
WITH registered AS (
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
),
users_after AS (
  SELECT user_id, user_login, user_role FROM users
  UNION ALL
  SELECT user_id, user_login, user_role FROM registered WHERE status = 'ok'
),
login_req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc,
         any_value(password_ok) AS password_ok
  FROM login_attempts GROUP BY request_id
),
login_fields AS (
  SELECT request_id, password_ok,
         CASE WHEN json_type(doc, '$.user_login') = 'VARCHAR'
              THEN json_extract_string(doc, '$.user_login') END AS user_login,
         coalesce(json_type(doc, '$.user_password') = 'VARCHAR', false) AS has_password
  FROM login_req
),
logins AS (SELECT user_login, min(user_id) AS user_id FROM users_after GROUP BY user_login),
logged_in AS (
  SELECT f.request_id,
         CASE WHEN f.user_login IS NULL OR NOT f.has_password THEN 'invalid_request'
              WHEN l.user_id IS NULL OR NOT coalesce(f.password_ok, false)
                THEN 'invalid_credentials'
              ELSE 'ok' END AS status
  FROM login_fields f LEFT JOIN logins l ON f.user_login = l.user_login
),
bought AS (
  SELECT request_id, status FROM (
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token, any_value(payload) AS payload
  FROM purchase_requests GROUP BY request_id
),
typed AS (
  SELECT request_id,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.product_id') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.product_id') END AS product_id,
         coalesce(session_token <> '', false) AS has_token,
         CASE WHEN regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
              THEN lower(replace(session_token, '-', '')) END AS token_key
  FROM req
),
sess AS (
  SELECT lower(replace(session_token, '-', '')) AS token_key, min(user_id) AS user_id
  FROM sessions
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
  GROUP BY 1
),
usr AS (SELECT user_id, min(user_role) AS user_role FROM users_after GROUP BY user_id),
first_row AS (
  SELECT product_id, price, seller_id FROM (
    SELECT product_id, price, seller_id,
           row_number() OVER (PARTITION BY product_id ORDER BY created_at, seller_id, price) AS rn
    FROM products) WHERE rn = 1
),
decided AS (
  SELECT t.request_id, t.product_id, s.user_id, f.price, f.seller_id,
         CASE WHEN t.product_id IS NULL THEN 'invalid_request'
              WHEN NOT t.has_token THEN 'no_token'
              WHEN s.token_key IS NULL THEN 'invalid_session'
              WHEN u.user_id IS NULL THEN 'user_not_found'
              WHEN u.user_role IS DISTINCT FROM 'customer' THEN 'forbidden_role'
              WHEN f.product_id IS NULL THEN 'product_not_found'
              ELSE 'ok' END AS status
  FROM typed t
  LEFT JOIN sess s ON t.token_key = s.token_key
  LEFT JOIN usr u ON s.user_id = u.user_id
  LEFT JOIN first_row f ON t.product_id = f.product_id
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN user_id END AS customer_id,
       product_id,
       CASE WHEN status = 'ok' THEN
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-'
         || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) END AS sell_id,
       CASE WHEN status = 'ok' THEN price END AS price,
       CASE WHEN status = 'ok' THEN seller_id END AS seller_id
FROM (SELECT *, md5('souk/sale:' || CAST(request_id AS VARCHAR)) AS h FROM decided)
  )
),
logged_out AS (
  SELECT request_id,
         CASE WHEN coalesce(any_value(session_token) <> '', false) THEN 'ok'
              ELSE 'no_token' END AS status
  FROM logout_requests GROUP BY request_id
)
SELECT 'register' AS stage, request_id, status FROM registered
UNION ALL SELECT 'login', request_id, status FROM logged_in
UNION ALL SELECT 'purchase', request_id, status FROM bought
UNION ALL SELECT 'logout', request_id, status FROM logged_out
