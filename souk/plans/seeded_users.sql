-- Starter users to insert, numbered after the largest stored id in seed file
-- order, in DuckDB SQL over seed_users and users.
WITH seeds AS (SELECT *, row_number() OVER () AS pos FROM seed_users),
fresh AS (
  SELECT * FROM seeds
  WHERE user_login NOT IN (SELECT user_login FROM users)
    AND NOT EXISTS (SELECT 1 FROM users WHERE user_login = 'admin')
),
base AS (SELECT coalesce(max(user_id), 0) AS m FROM users)
SELECT m + row_number() OVER (ORDER BY pos) AS user_id, user_login, user_password, user_role
FROM fresh, base
