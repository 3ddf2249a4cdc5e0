-- Every users and every sessions row under common columns, in DuckDB SQL.
SELECT 'users' AS table_name, user_id, user_login, user_password, user_role,
       CAST(NULL AS VARCHAR) AS session_token, CAST(NULL AS TIMESTAMP) AS session_start,
       CAST(NULL AS TIMESTAMP) AS session_end
FROM users
UNION ALL
SELECT 'sessions', user_id, NULL, NULL, NULL, session_token, session_start, session_end
FROM sessions
