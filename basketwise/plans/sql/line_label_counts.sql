-- line_label_counts: the query's expected result, stated in SQL (DuckDB dialect).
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
), filled AS (
    SELECT order_id, user_id, order_number, order_dow, order_hour_of_day,
           CAST(coalesce(days_since_prior_order, 0) AS FLOAT) AS days_since_prior_order
    FROM orders_c WHERE eval_set IN ('prior', 'train', 'test')
), frames AS (
    SELECT 'prior' AS frame, l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number,
           o.order_dow, o.order_hour_of_day, o.days_since_prior_order
    FROM prior_c l LEFT JOIN filled o USING (order_id)
    UNION ALL
    SELECT 'train', l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number,
           o.order_dow, o.order_hour_of_day, o.days_since_prior_order
    FROM train_c l LEFT JOIN filled o USING (order_id)
)
SELECT frame, reordered, count(*) AS rows FROM frames GROUP BY frame, reordered
