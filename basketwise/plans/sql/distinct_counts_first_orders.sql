-- distinct_counts_first_orders: the query's expected result, stated in SQL (DuckDB dialect).
WITH first AS (SELECT DISTINCT * FROM basket_orders WHERE order_number = 1)
SELECT 'order_id' AS column_name, count(DISTINCT order_id) AS distinct_count FROM first
UNION ALL
SELECT 'user_id' AS column_name, count(DISTINCT user_id) AS distinct_count FROM first
UNION ALL
SELECT 'eval_set' AS column_name, count(DISTINCT eval_set) AS distinct_count FROM first
UNION ALL
SELECT 'order_number' AS column_name, count(DISTINCT order_number) AS distinct_count FROM first
UNION ALL
SELECT 'order_dow' AS column_name, count(DISTINCT order_dow) AS distinct_count FROM first
UNION ALL
SELECT 'order_hour_of_day' AS column_name, count(DISTINCT order_hour_of_day) AS distinct_count FROM first
UNION ALL
SELECT 'days_since_prior_order' AS column_name, count(DISTINCT days_since_prior_order) AS distinct_count FROM first
