-- One catalog row per product id (earliest created_at, then lowest seller_id,
-- then lowest price), in DuckDB SQL over products.
SELECT product_id, product_name, product_description, category, price, seller_id,
       created_at, updated_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY product_id
           ORDER BY created_at, seller_id, price, product_name NULLS FIRST,
                    product_description NULLS FIRST, category NULLS FIRST,
                    updated_at NULLS FIRST) AS rn
  FROM products)
WHERE rn = 1
