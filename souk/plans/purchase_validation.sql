-- Validity and product id of each distinct purchase body, in DuckDB SQL over
-- purchase_requests.
WITH req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc
  FROM purchase_requests GROUP BY request_id
)
SELECT request_id,
       coalesce(json_type(doc, '$.product_id') = 'VARCHAR', false) AS valid,
       CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR'
            THEN json_extract_string(doc, '$.product_id') END AS product_id
FROM req
