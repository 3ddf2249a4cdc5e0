-- New and previous end of each session named by a logout request, in DuckDB
-- SQL over logout_requests and sessions.
WITH latest AS (
  SELECT lower(replace(session_token, '-', '')) AS token_key,
         max(timezone('UTC', received_at)) AS new_end
  FROM logout_requests
  WHERE regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
  GROUP BY 1
)
SELECT s.session_token, l.new_end AS session_end, s.session_end AS previous_end
FROM sessions s JOIN latest l ON lower(replace(s.session_token, '-', '')) = l.token_key
