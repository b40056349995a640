-- eval_set_split: the query's expected result, stated in SQL (DuckDB dialect).
WITH orders_c AS (
    -- distinct orders, eval_set trimmed of blanks and tabs and lower-cased
    SELECT order_id, user_id, lower(trim(eval_set, ' ' || chr(9))) AS eval_set, order_number,
           order_dow, order_hour_of_day, days_since_prior_order
    FROM (SELECT DISTINCT * FROM basket_orders)
)
SELECT eval_set, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users
FROM orders_c GROUP BY eval_set
