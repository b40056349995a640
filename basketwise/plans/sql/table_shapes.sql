-- table_shapes: the query's expected result, stated in SQL (DuckDB dialect).
SELECT 'basket_orders' AS table_name, (SELECT count(*) FROM basket_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_orders)) AS distinct_rows, 7 AS columns
UNION ALL
SELECT 'prior_lines' AS table_name, (SELECT count(*) FROM prior_lines) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM prior_lines)) AS distinct_rows, 4 AS columns
UNION ALL
SELECT 'train_lines' AS table_name, (SELECT count(*) FROM train_lines) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM train_lines)) AS distinct_rows, 4 AS columns
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows, 4 AS columns
UNION ALL
SELECT 'aisles' AS table_name, (SELECT count(*) FROM aisles) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM aisles)) AS distinct_rows, 2 AS columns
UNION ALL
SELECT 'departments' AS table_name, (SELECT count(*) FROM departments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS distinct_rows, 2 AS columns
