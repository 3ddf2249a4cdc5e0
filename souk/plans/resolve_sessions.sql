-- Session check of each distinct purchase request (no lifetime rule), in
-- DuckDB SQL over purchase_requests and sessions.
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
)
SELECT request_id,
       CASE WHEN NOT has_token THEN 'no_token'
            WHEN s.token_key IS NULL THEN 'invalid_session' ELSE 'ok' END AS status,
       CASE WHEN has_token AND s.token_key IS NOT NULL THEN s.user_id END AS user_id
FROM keyed k LEFT JOIN sess s ON k.token_key = s.token_key
