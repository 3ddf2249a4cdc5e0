-- Validity, login and role of each distinct sign-up body, in DuckDB SQL over
-- registration_requests.
WITH req AS (
  SELECT request_id, any_value(payload) AS payload
  FROM registration_requests GROUP BY request_id
),
fields AS (
  SELECT request_id,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_login') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_login') END AS user_login,
         coalesce(json_type(TRY_CAST(payload AS JSON), '$.user_password') = 'VARCHAR', false)
           AS has_password,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_role') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_role') END AS user_role
  FROM req
)
SELECT request_id,
       user_login IS NOT NULL AND has_password
         AND coalesce(user_role IN ('admin', 'seller', 'customer'), false) AS valid,
       user_login, user_role
FROM fields
