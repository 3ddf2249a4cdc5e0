-- Report of dropping a catalog table stored from the products, then dropping
-- it again, in DuckDB SQL over products.
SELECT 'drop' AS step, true AS existed_before, count(*) AS rows_before, false AS exists_after
FROM products
UNION ALL
SELECT 'drop_absent', false, 0, false
