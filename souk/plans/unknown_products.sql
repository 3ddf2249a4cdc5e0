-- Valid purchase requests whose product id is in no catalog row, in DuckDB
-- SQL over purchase_requests and products.
WITH req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc
  FROM purchase_requests GROUP BY request_id
)
SELECT request_id, json_extract_string(doc, '$.product_id') AS product_id
FROM req
WHERE json_type(doc, '$.product_id') = 'VARCHAR'
  AND json_extract_string(doc, '$.product_id') NOT IN (SELECT product_id FROM products)
