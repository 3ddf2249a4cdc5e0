-- Session check and caller role of each distinct listing request, in DuckDB
-- SQL over product_requests, sessions and users.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token,
         TRY_CAST(any_value(payload) AS JSON) AS doc
  FROM product_requests GROUP BY request_id
),
typed AS (
  SELECT request_id,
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
  SELECT lower(replace(session_token, '-', '')) AS token_key, min(user_id) AS user_id
  FROM sessions
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
  GROUP BY 1
),
decided AS (
  SELECT t.request_id, u.user_role,
         CASE WHEN NOT t.has_token THEN 'no_token'
              WHEN s.token_key IS NULL THEN 'invalid_session'
              WHEN u.user_id IS NULL THEN 'user_not_found' ELSE 'ok' END AS status
  FROM typed t LEFT JOIN sess s ON t.token_key = s.token_key
  LEFT JOIN users u ON s.user_id = u.user_id
)
SELECT request_id, status, CASE WHEN status = 'ok' THEN user_role END AS user_role FROM decided
