-- Required-value and length rule of each sign-up object, in DuckDB SQL over
-- registration_requests.
WITH req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc
  FROM registration_requests GROUP BY request_id
),
fields AS (
  SELECT request_id,
         coalesce(json_type(doc, '$.user_login'), 'NULL') = 'NULL'
           OR coalesce(json_type(doc, '$.user_password'), 'NULL') = 'NULL'
           OR coalesce(json_type(doc, '$.user_role'), 'NULL') = 'NULL' AS missing,
         CASE WHEN json_type(doc, '$.user_login') = 'VARCHAR'
              THEN json_extract_string(doc, '$.user_login') END AS user_login,
         CASE WHEN json_type(doc, '$.user_role') = 'VARCHAR'
              THEN json_extract_string(doc, '$.user_role') END AS user_role
  FROM req WHERE json_type(doc) = 'OBJECT'
)
SELECT request_id,
       CASE WHEN missing THEN 'value_missing'
            WHEN coalesce(length(user_login) > 255, false)
                 OR coalesce(length(user_role) > 255, false) THEN 'value_too_long'
            ELSE 'ok' END AS status,
       CAST(length(user_login) AS INTEGER) AS login_length
FROM fields
