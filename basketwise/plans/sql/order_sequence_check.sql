-- order_sequence_check: the query's expected result, stated in SQL (DuckDB dialect).
WITH orders_c AS (
    -- distinct orders, eval_set trimmed of blanks and tabs and lower-cased
    SELECT order_id, user_id, lower(trim(eval_set, ' ' || chr(9))) AS eval_set, order_number,
           order_dow, order_hour_of_day, days_since_prior_order
    FROM (SELECT DISTINCT * FROM basket_orders)
)
SELECT * FROM (
    SELECT user_id, count(DISTINCT order_id) AS n_orders, CAST(max(order_number) AS INTEGER) AS max_order_number,
           count(DISTINCT order_number) AS n_numbers,
           count(*) FILTER (WHERE eval_set IN ('train', 'test')) AS n_targets,
           coalesce(max(order_number) FILTER (WHERE eval_set IN ('train', 'test')) = max(order_number), false) AS target_is_last
    FROM orders_c GROUP BY user_id)
WHERE n_numbers <> n_orders OR max_order_number <> n_orders OR n_targets <> 1 OR NOT target_is_last
