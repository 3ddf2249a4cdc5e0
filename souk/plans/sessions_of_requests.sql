-- Stored session token and user id named by each distinct purchase request's
-- token, in DuckDB SQL over purchase_requests and sessions.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token
  FROM purchase_requests GROUP BY request_id
),
keyed AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
              THEN lower(replace(session_token, '-', '')) END AS token_key
  FROM req
),
sess AS (
  SELECT lower(replace(session_token, '-', '')) AS token_key,
         min(session_token) AS session_token, min(user_id) AS user_id
  FROM sessions
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
  GROUP BY 1
)
SELECT k.request_id, s.session_token, s.user_id
FROM keyed k LEFT JOIN sess s ON k.token_key = s.token_key
