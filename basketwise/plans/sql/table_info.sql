-- table_info: the query's expected result, stated in SQL (DuckDB dialect).
SELECT 'basket_orders' AS table_name, 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(order_id) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'user_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(user_id) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'eval_set' AS column_name, 3 AS position, 'string' AS data_type, count(eval_set) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'order_number' AS column_name, 4 AS position, 'smallint' AS data_type, count(order_number) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'order_dow' AS column_name, 5 AS position, 'tinyint' AS data_type, count(order_dow) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'order_hour_of_day' AS column_name, 6 AS position, 'tinyint' AS data_type, count(order_hour_of_day) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'days_since_prior_order' AS column_name, 7 AS position, 'float' AS data_type, count(days_since_prior_order) AS non_null, count(*) AS rows FROM basket_orders
UNION ALL
SELECT 'prior_lines' AS table_name, 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(order_id) AS non_null, count(*) AS rows FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'product_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(product_id) AS non_null, count(*) AS rows FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'add_to_cart_order' AS column_name, 3 AS position, 'smallint' AS data_type, count(add_to_cart_order) AS non_null, count(*) AS rows FROM prior_lines
UNION ALL
SELECT 'prior_lines' AS table_name, 'reordered' AS column_name, 4 AS position, 'tinyint' AS data_type, count(reordered) AS non_null, count(*) AS rows FROM prior_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'order_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(order_id) AS non_null, count(*) AS rows FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'product_id' AS column_name, 2 AS position, 'bigint' AS data_type, count(product_id) AS non_null, count(*) AS rows FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'add_to_cart_order' AS column_name, 3 AS position, 'smallint' AS data_type, count(add_to_cart_order) AS non_null, count(*) AS rows FROM train_lines
UNION ALL
SELECT 'train_lines' AS table_name, 'reordered' AS column_name, 4 AS position, 'tinyint' AS data_type, count(reordered) AS non_null, count(*) AS rows FROM train_lines
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(product_id) AS non_null, count(*) AS rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 2 AS position, 'string' AS data_type, count(product_name) AS non_null, count(*) AS rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'aisle_id' AS column_name, 3 AS position, 'bigint' AS data_type, count(aisle_id) AS non_null, count(*) AS rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'department_id' AS column_name, 4 AS position, 'bigint' AS data_type, count(department_id) AS non_null, count(*) AS rows FROM products
UNION ALL
SELECT 'aisles' AS table_name, 'aisle_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(aisle_id) AS non_null, count(*) AS rows FROM aisles
UNION ALL
SELECT 'aisles' AS table_name, 'aisle' AS column_name, 2 AS position, 'string' AS data_type, count(aisle) AS non_null, count(*) AS rows FROM aisles
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(department_id) AS non_null, count(*) AS rows FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department' AS column_name, 2 AS position, 'string' AS data_type, count(department) AS non_null, count(*) AS rows FROM departments
