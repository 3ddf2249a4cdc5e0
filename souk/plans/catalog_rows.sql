-- The six typed product fields of every products row, in DuckDB SQL.
SELECT product_id, product_name, product_description, category, price, seller_id
FROM products
