-- Price and seller of the product each valid purchase request names, in
-- DuckDB SQL over purchase_requests and products.
WITH req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc
  FROM purchase_requests GROUP BY request_id
),
valid AS (
  SELECT request_id, json_extract_string(doc, '$.product_id') AS product_id
  FROM req WHERE json_type(doc, '$.product_id') = 'VARCHAR'
),
first_row AS (
  SELECT product_id, price, seller_id FROM (
    SELECT product_id, price, seller_id,
           row_number() OVER (PARTITION BY product_id ORDER BY created_at, seller_id, price) AS rn
    FROM products) WHERE rn = 1
)
SELECT v.request_id, v.product_id, f.price, f.seller_id
FROM valid v LEFT JOIN first_row f ON v.product_id = f.product_id
