-- Role rule of each valid sign-up, in DuckDB SQL over registration_requests.
WITH req AS (
  SELECT request_id, any_value(payload) AS payload
  FROM registration_requests GROUP BY request_id
),
fields AS (
  SELECT request_id,
         json_type(TRY_CAST(payload AS JSON), '$.user_login') = 'VARCHAR' AS has_login,
         json_type(TRY_CAST(payload AS JSON), '$.user_password') = 'VARCHAR' AS has_password,
         CASE WHEN json_type(TRY_CAST(payload AS JSON), '$.user_role') = 'VARCHAR'
              THEN json_extract_string(TRY_CAST(payload AS JSON), '$.user_role') END AS user_role
  FROM req
)
SELECT request_id, user_role,
       CASE WHEN user_role = 'admin' THEN 'role_not_allowed' ELSE 'ok' END AS status
FROM fields
WHERE has_login AND has_password AND user_role IN ('admin', 'seller', 'customer')
