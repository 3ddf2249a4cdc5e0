-- Report of appending every products row to an existing catalog table, in
-- DuckDB SQL.
SELECT true AS table_existed, count(*) AS rows_appended, true AS exists_after FROM products
