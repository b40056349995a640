-- zero_gap_first_orders: the query's expected result, stated in SQL (DuckDB dialect).
SELECT order_id, user_id
FROM (SELECT DISTINCT * FROM basket_orders) WHERE order_number = 1 AND days_since_prior_order = 0
