-- null_profile_features: the query's expected result, stated in SQL (DuckDB dialect).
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
known AS (
    SELECT l.order_id, l.product_id, o.user_id, o.order_number
    FROM prior_c l JOIN orders_c o USING (order_id)
),
totals AS (
    SELECT user_id, CAST(max(order_number) AS INTEGER) AS total_orders FROM orders_c GROUP BY user_id
),
pairs AS (
    SELECT k.user_id, k.product_id, count(*) AS uxp_total_bought,
           CAST(min(k.order_number) AS INTEGER) AS first_order_number,
           count(*) FILTER (WHERE t.total_orders - k.order_number + 1 <= 5) AS recent
    FROM known k JOIN totals t USING (user_id)
    GROUP BY k.user_id, k.product_id
),
one_shot AS (
    SELECT product_id, count(*) FILTER (WHERE uxp_total_bought = 1) AS ones, count(*) AS buyers
    FROM pairs GROUP BY product_id
),
rates AS (
    SELECT product_id, avg(reordered) AS reorder_ratio, avg(add_to_cart_order) AS mean_add_to_cart_order
    FROM prior_c GROUP BY product_id
),
sizes AS (
    SELECT o.user_id, avg(coalesce(s.n, 0)) AS order_size_avg
    FROM orders_c o LEFT JOIN (SELECT order_id, count(*) AS n FROM prior_c GROUP BY order_id) s USING (order_id)
    GROUP BY o.user_id
),
uxp AS (
    SELECT p.user_id, p.product_id, p.uxp_total_bought,
           CASE WHEN os.ones > 0 THEN os.ones / os.buyers END AS one_shot_ratio_product,
           nullif(p.recent, 0) AS times_last5,
           CAST(nullif(p.recent, 0) AS DOUBLE) / 5 AS times_last5_ratio,
           t.total_orders, p.first_order_number, r.reorder_ratio, r.mean_add_to_cart_order, s.order_size_avg
    FROM pairs p JOIN totals t USING (user_id)
    LEFT JOIN one_shot os USING (product_id)
    LEFT JOIN rates r USING (product_id)
    LEFT JOIN sizes s USING (user_id)
)
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'uxp_total_bought' AS column_name, count(*) FILTER (WHERE uxp_total_bought IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'one_shot_ratio_product' AS column_name, count(*) FILTER (WHERE one_shot_ratio_product IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'times_last5' AS column_name, count(*) FILTER (WHERE times_last5 IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'times_last5_ratio' AS column_name, count(*) FILTER (WHERE times_last5_ratio IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'total_orders' AS column_name, count(*) FILTER (WHERE total_orders IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'first_order_number' AS column_name, count(*) FILTER (WHERE first_order_number IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'reorder_ratio' AS column_name, count(*) FILTER (WHERE reorder_ratio IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'mean_add_to_cart_order' AS column_name, count(*) FILTER (WHERE mean_add_to_cart_order IS NULL) AS null_count FROM uxp
UNION ALL
SELECT 'order_size_avg' AS column_name, count(*) FILTER (WHERE order_size_avg IS NULL) AS null_count FROM uxp
