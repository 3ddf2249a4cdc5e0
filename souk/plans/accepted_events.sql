-- Purchase event of each accepted request, in DuckDB SQL over
-- purchase_requests, sessions, users and products.
SELECT request_id, customer_id, product_id, sell_id, price, seller_id FROM (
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
usr AS (SELECT user_id, min(user_role) AS user_role FROM users GROUP BY user_id),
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
) WHERE status = 'ok'
