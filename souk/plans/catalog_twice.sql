-- A catalog of the products with every products row appended once more, in
-- DuckDB SQL.
SELECT product_id, product_name, product_description, category, price, seller_id,
       created_at, updated_at
FROM products
UNION ALL
SELECT product_id, product_name, product_description, category, price, seller_id,
       created_at, updated_at
FROM products
