-- first_orders_null_gap: the query's expected result, stated in SQL (DuckDB dialect).
SELECT order_id, user_id, order_number, order_number = 1 AS is_first
FROM (SELECT DISTINCT * FROM basket_orders) WHERE days_since_prior_order IS NULL
