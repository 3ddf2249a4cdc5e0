-- The sessions table after applying the logouts, in DuckDB SQL over
-- logout_requests and sessions.
WITH latest AS (
  SELECT lower(replace(session_token, '-', '')) AS token_key,
         max(timezone('UTC', received_at)) AS new_end
  FROM logout_requests
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
  GROUP BY 1
)
SELECT s.session_token, s.user_id, s.session_start,
       CASE WHEN l.token_key IS NOT NULL THEN l.new_end ELSE s.session_end END AS session_end
FROM sessions s LEFT JOIN latest l ON lower(replace(s.session_token, '-', '')) = l.token_key
