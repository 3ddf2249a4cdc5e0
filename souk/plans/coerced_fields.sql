-- Lenient price and description of each distinct listing body, in DuckDB SQL
-- over product_requests.
WITH req AS (
  SELECT request_id, any_value(session_token) AS session_token,
         TRY_CAST(any_value(payload) AS JSON) AS doc
  FROM product_requests GROUP BY request_id
),
typed AS (
  SELECT request_id,
         CASE WHEN json_type(doc, '$.product_name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.product_name') END AS product_name,
         CASE WHEN json_type(doc, '$.product_description') = 'VARCHAR'
              THEN json_extract_string(doc, '$.product_description') END AS product_description,
         CASE WHEN json_type(doc, '$.category') = 'VARCHAR'
              THEN json_extract_string(doc, '$.category') END AS category,
         CASE WHEN json_type(doc, '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract(doc, '$.price') AS DOUBLE)
              WHEN json_type(doc, '$.price') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(doc, '$.price'),
                                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(json_extract_string(doc, '$.price') AS DOUBLE) END AS price,
         coalesce(session_token <> '', false) AS has_token,
         CASE WHEN regexp_full_match(lower(replace(session_token, '-', '')), '[0-9a-f]{32}')
              THEN lower(replace(session_token, '-', '')) END AS token_key
  FROM req
)
SELECT t.request_id,
       CASE WHEN json_type(r.doc) = 'OBJECT' THEN t.price END AS price,
       CASE WHEN coalesce(json_type(r.doc), '') <> 'OBJECT' THEN NULL
            WHEN json_type(r.doc, '$.product_description') IS NULL THEN ''
            ELSE t.product_description END AS product_description
FROM typed t JOIN req r ON t.request_id = r.request_id
