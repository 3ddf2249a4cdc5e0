-- Canonical UUID form of each distinct logout request's token, in DuckDB SQL
-- over logout_requests.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token
  FROM logout_requests GROUP BY request_id
),
keyed AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
              THEN lower(replace(session_token, '-', '')) END AS k
  FROM req
)
SELECT request_id,
       CASE WHEN k IS NOT NULL THEN substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-'
            || substr(k, 13, 4) || '-' || substr(k, 17, 4) || '-' || substr(k, 21, 12) END
         AS token_norm
FROM keyed
