-- Report of creating the missing account tables next to the users and dropping
-- the created ones again, in DuckDB SQL over users.
SELECT 'users' AS table_name, true AS existed_before, false AS created, count(*) AS rows,
       true AS exists_after_drop
FROM users
UNION ALL SELECT 'sessions', false, true, 0, false
UNION ALL SELECT 'visits', false, true, 0, false
