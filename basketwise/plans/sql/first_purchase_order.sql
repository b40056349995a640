-- first_purchase_order: the query's expected result, stated in SQL (DuckDB dialect).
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
)
SELECT o.user_id, l.product_id, CAST(min(o.order_number) AS INTEGER) AS first_order_number
FROM prior_c l JOIN orders_c o USING (order_id) GROUP BY o.user_id, l.product_id
