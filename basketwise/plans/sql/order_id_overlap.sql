-- order_id_overlap: the query's expected result, stated in SQL (DuckDB dialect).
WITH orders_c AS (
    -- distinct orders, eval_set trimmed of blanks and tabs and lower-cased
    SELECT order_id, user_id, lower(trim(eval_set, ' ' || chr(9))) AS eval_set, order_number,
           order_dow, order_hour_of_day, days_since_prior_order
    FROM (SELECT DISTINCT * FROM basket_orders)
)
SELECT 'prior_lines' AS line_table, 'prior' AS eval_set,
       (SELECT count(DISTINCT order_id) FROM prior_lines) AS line_orders,
       (SELECT count(DISTINCT order_id) FROM orders_c WHERE eval_set = 'prior') AS set_orders,
       (SELECT count(*) FROM (SELECT order_id FROM prior_lines INTERSECT SELECT order_id FROM orders_c WHERE eval_set = 'prior')) AS common_orders
UNION ALL
SELECT 'train_lines', 'train',
       (SELECT count(DISTINCT order_id) FROM train_lines),
       (SELECT count(DISTINCT order_id) FROM orders_c WHERE eval_set = 'train'),
       (SELECT count(*) FROM (SELECT order_id FROM train_lines INTERSECT SELECT order_id FROM orders_c WHERE eval_set = 'train'))
