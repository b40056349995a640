-- reordered_flag_check: the query's expected result, stated in SQL (DuckDB dialect).
WITH orders_c AS (
    -- distinct orders, eval_set trimmed of blanks and tabs and lower-cased
    SELECT order_id, user_id, lower(trim(eval_set, ' ' || chr(9))) AS eval_set, order_number,
           order_dow, order_hour_of_day, days_since_prior_order
    FROM (SELECT DISTINCT * FROM basket_orders)
),
prior_c AS (
    -- one row per (order_id, product_id): the smallest non-null cart position wins
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
        FROM prior_lines)
    WHERE rn = 1
),
train_c AS (
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
        FROM train_lines)
    WHERE rn = 1
), tagged AS (
    SELECT 'prior_lines' AS line_table, l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM prior_c l JOIN orders_c o USING (order_id)
    UNION ALL
    SELECT 'train_lines', l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM train_c l JOIN orders_c o USING (order_id)
)
SELECT a.line_table, a.order_id, a.product_id, a.reordered, a.expected FROM (
    SELECT t.*, CASE WHEN EXISTS (SELECT 1 FROM tagged e WHERE e.user_id = t.user_id AND e.product_id = t.product_id
                                   AND e.order_number < t.order_number) THEN 1 ELSE 0 END AS expected
    FROM tagged t) a
WHERE a.reordered IS NOT NULL AND a.reordered <> a.expected
