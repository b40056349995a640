-- user_reorder_profile: the query's expected result, stated in SQL (DuckDB dialect).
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
, prior AS (SELECT * FROM orders_c WHERE eval_set = 'prior'),
per_order AS (SELECT user_id, count(*) AS prior_orders, avg(days_since_prior_order) AS mean_days_between_orders FROM prior GROUP BY user_id),
per_line AS (SELECT p.user_id, count(*) AS prior_lines, count(DISTINCT l.product_id) AS distinct_products, avg(l.reordered) AS reorder_share
             FROM prior_c l JOIN prior p USING (order_id) GROUP BY p.user_id)
SELECT o.user_id, o.prior_orders, coalesce(l.prior_lines, 0) AS prior_lines, coalesce(l.distinct_products, 0) AS distinct_products,
       l.reorder_share, o.mean_days_between_orders
FROM per_order o LEFT JOIN per_line l USING (user_id)
