-- Buying permission of each purchase caller with a valid session, in DuckDB
-- SQL over purchase_requests, sessions and users.
SELECT request_id, user_role, coalesce(user_role = 'customer', false) AS allowed
FROM (
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token
  FROM purchase_requests GROUP BY request_id
),
keyed AS (
  SELECT request_id, coalesce(session_token <> '', false) AS has_token,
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
  SELECT k.request_id, s.user_id, u.user_role,
         CASE WHEN NOT k.has_token THEN 'no_token'
              WHEN s.token_key IS NULL THEN 'invalid_session'
              WHEN u.user_id IS NULL THEN 'user_not_found' ELSE 'ok' END AS status
  FROM keyed k LEFT JOIN sess s ON k.token_key = s.token_key
  LEFT JOIN users u ON s.user_id = u.user_id
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN user_id END AS user_id,
       CASE WHEN status = 'ok' THEN user_role END AS user_role
FROM decided
) WHERE status = 'ok'
