-- Every products row as the catalog table stores it, in DuckDB SQL.
SELECT product_id, product_name, product_description, category, price, seller_id,
       created_at, updated_at
FROM products
