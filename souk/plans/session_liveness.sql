-- Whether each session is live at the latest recorded session start, in
-- DuckDB SQL over sessions.
WITH t AS (SELECT max(session_start) AS as_of FROM sessions)
SELECT session_token,
       coalesce(session_start IS NOT NULL AND session_start <= as_of
                AND as_of < session_start + INTERVAL 24 HOUR
                AND (session_end IS NULL OR as_of < session_end), false) AS live
FROM sessions, t
