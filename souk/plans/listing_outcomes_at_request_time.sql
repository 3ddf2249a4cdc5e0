-- Outcome of each distinct listing request with the session lifetime checked
-- at each request's own received_at (UTC wall time), in DuckDB SQL over
-- product_requests, sessions and users.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token,
         TRY_CAST(any_value(payload) AS JSON) AS doc,
         timezone('UTC', any_value(received_at)) AS t
  FROM product_requests GROUP BY request_id
),
typed AS (
  SELECT request_id, t,
         CASE WHEN json_type(doc, '$.product_name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.product_name') END AS product_name,
         CASE WHEN json_type(doc, '$.product_description') = 'VARCHAR'
              THEN json_extract_string(doc, '$.product_description') END AS product_description,
         CASE WHEN json_type(doc, '$.category') = 'VARCHAR'
              THEN json_extract_string(doc, '$.category') END AS category,
         CASE WHEN json_type(doc, '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract(doc, '$.price') AS DOUBLE)
              WHEN json_type(doc, '$.price') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(doc, '$.price'),
                                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(json_extract_string(doc, '$.price') AS DOUBLE) END AS price,
         coalesce(session_token <> '', false) AS has_token,
         CASE WHEN regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
              THEN lower(replace(session_token, '-', '')) END AS token_key
  FROM req
),
sess AS (
  SELECT lower(replace(session_token, '-', '')) AS token_key, min(user_id) AS user_id,
         min(session_start) AS session_start, min(session_end) AS session_end
  FROM sessions
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
  GROUP BY 1
),
decided AS (
  SELECT t.* EXCLUDE (t), s.user_id,
         CASE WHEN t.product_name IS NULL OR t.product_description IS NULL
                   OR t.category IS NULL OR t.price IS NULL THEN 'invalid_request'
              WHEN NOT t.has_token THEN 'no_token'
              WHEN s.token_key IS NULL THEN 'invalid_session'
              WHEN NOT coalesce(s.session_start <= t.t AND t.t < s.session_start + INTERVAL 24 HOUR
                                AND (s.session_end IS NULL OR t.t < s.session_end), false)
                THEN 'invalid_session'
              WHEN u.user_id IS NULL THEN 'user_not_found'
              WHEN coalesce(u.user_role NOT IN ('seller', 'admin'), true) THEN 'forbidden_role'
              ELSE 'ok' END AS status
  FROM typed t LEFT JOIN sess s ON t.token_key = s.token_key
  LEFT JOIN users u ON s.user_id = u.user_id
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-'
         || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) END AS product_id,
       CASE WHEN status = 'ok' THEN product_name END AS product_name,
       CASE WHEN status = 'ok' THEN product_description END AS product_description,
       CASE WHEN status = 'ok' THEN category END AS category,
       CASE WHEN status = 'ok' THEN price END AS price,
       CASE WHEN status = 'ok' THEN user_id END AS seller_id
FROM (SELECT *, md5('souk/product:' || CAST(request_id AS VARCHAR)) AS h FROM decided)
