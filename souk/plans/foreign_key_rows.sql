-- Sessions and visits with whether their user exists, in DuckDB SQL over
-- sessions, visits and users.
SELECT 'sessions' AS table_name, session_token AS row_key, user_id,
       user_id IN (SELECT user_id FROM users) AS has_user
FROM sessions
UNION ALL
SELECT 'visits', CAST(visit_id AS VARCHAR), user_id, user_id IN (SELECT user_id FROM users)
FROM visits
