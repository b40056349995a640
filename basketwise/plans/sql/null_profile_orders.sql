-- null_profile_orders: the query's expected result, stated in SQL (DuckDB dialect).
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM basket_orders
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM basket_orders
UNION ALL
SELECT 'eval_set' AS column_name, count(*) FILTER (WHERE eval_set IS NULL) AS null_count FROM basket_orders
UNION ALL
SELECT 'order_number' AS column_name, count(*) FILTER (WHERE order_number IS NULL) AS null_count FROM basket_orders
UNION ALL
SELECT 'order_dow' AS column_name, count(*) FILTER (WHERE order_dow IS NULL) AS null_count FROM basket_orders
UNION ALL
SELECT 'order_hour_of_day' AS column_name, count(*) FILTER (WHERE order_hour_of_day IS NULL) AS null_count FROM basket_orders
UNION ALL
SELECT 'days_since_prior_order' AS column_name, count(*) FILTER (WHERE days_since_prior_order IS NULL) AS null_count FROM basket_orders
