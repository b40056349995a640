-- first_order_gap_values: the query's expected result, stated in SQL (DuckDB dialect).
SELECT days_since_prior_order AS gap_value, count(*) AS orders
FROM (SELECT DISTINCT * FROM basket_orders) WHERE order_number = 1 GROUP BY days_since_prior_order
