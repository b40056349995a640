-- orphan_lines: the query's expected result, stated in SQL (DuckDB dialect).
SELECT 'prior_lines' AS line_table, 'unknown_order' AS reason, count(*) AS rows, count(DISTINCT order_id) AS distinct_ids
FROM prior_lines WHERE order_id NOT IN (SELECT order_id FROM basket_orders)
UNION ALL
SELECT 'prior_lines', 'unknown_product', count(*), count(DISTINCT product_id)
FROM prior_lines WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'train_lines' AS line_table, 'unknown_order' AS reason, count(*) AS rows, count(DISTINCT order_id) AS distinct_ids
FROM train_lines WHERE order_id NOT IN (SELECT order_id FROM basket_orders)
UNION ALL
SELECT 'train_lines', 'unknown_product', count(*), count(DISTINCT product_id)
FROM train_lines WHERE product_id NOT IN (SELECT product_id FROM products)
