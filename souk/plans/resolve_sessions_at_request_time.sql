-- Session check of each distinct purchase request with the lifetime and logout
-- checked at its own received_at (UTC wall time), in DuckDB SQL over
-- purchase_requests and sessions.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token,
         timezone('UTC', any_value(received_at)) AS t
  FROM purchase_requests GROUP BY request_id
),
keyed AS (
  SELECT request_id, t, coalesce(session_token <> '', false) AS has_token,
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
)
SELECT request_id, status, CASE WHEN status = 'ok' THEN user_id END AS user_id
FROM (
  SELECT k.request_id, s.user_id,
         CASE WHEN NOT k.has_token THEN 'no_token'
              WHEN s.token_key IS NULL THEN 'invalid_session'
              WHEN NOT coalesce(s.session_start <= k.t AND k.t < s.session_start + INTERVAL 24 HOUR
                                AND (s.session_end IS NULL OR k.t < s.session_end), false)
                THEN 'invalid_session'
              ELSE 'ok' END AS status
  FROM keyed k LEFT JOIN sess s ON k.token_key = s.token_key)
