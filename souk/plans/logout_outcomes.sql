-- Answer to each distinct logout request, in DuckDB SQL over logout_requests
-- and sessions.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token
  FROM logout_requests GROUP BY request_id
),
sess AS (
  SELECT DISTINCT lower(replace(session_token, '-', '')) AS token_key FROM sessions
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
)
SELECT r.request_id,
       CASE WHEN coalesce(r.session_token <> '', false) THEN 'ok' ELSE 'no_token' END AS status,
       s.token_key IS NOT NULL AS matched
FROM req r LEFT JOIN sess s
  ON regexp_full_match(lower(replace(r.session_token, '-', '')), '[0-9a-f]{32}')
 AND lower(replace(r.session_token, '-', '')) = s.token_key
