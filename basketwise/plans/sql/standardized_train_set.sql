-- standardized_train_set: the query's expected result, stated in SQL (DuckDB dialect).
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
),
features AS (
    SELECT user_id, product_id, uxp_total_bought,
           coalesce(one_shot_ratio_product, 0) AS one_shot_ratio_product,
           coalesce(times_last5, 0) AS times_last5,
           coalesce(times_last5_ratio, 0) AS times_last5_ratio,
           total_orders, first_order_number, reorder_ratio, mean_add_to_cart_order, order_size_avg
    FROM uxp
),
train_cands AS (
    SELECT f.*, o.order_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
           CAST(coalesce(t.reordered, 0) AS INTEGER) AS reordered
    FROM features f
    JOIN orders_c o ON o.user_id = f.user_id AND o.eval_set = 'train'
    LEFT JOIN train_c t ON t.order_id = o.order_id AND t.product_id = f.product_id
), st AS (SELECT avg(uxp_total_bought) AS m_uxp_total_bought, stddev_pop(uxp_total_bought) AS s_uxp_total_bought, avg(one_shot_ratio_product) AS m_one_shot_ratio_product, stddev_pop(one_shot_ratio_product) AS s_one_shot_ratio_product, avg(times_last5) AS m_times_last5, stddev_pop(times_last5) AS s_times_last5, avg(times_last5_ratio) AS m_times_last5_ratio, stddev_pop(times_last5_ratio) AS s_times_last5_ratio, avg(total_orders) AS m_total_orders, stddev_pop(total_orders) AS s_total_orders, avg(first_order_number) AS m_first_order_number, stddev_pop(first_order_number) AS s_first_order_number, avg(reorder_ratio) AS m_reorder_ratio, stddev_pop(reorder_ratio) AS s_reorder_ratio, avg(mean_add_to_cart_order) AS m_mean_add_to_cart_order, stddev_pop(mean_add_to_cart_order) AS s_mean_add_to_cart_order, avg(order_size_avg) AS m_order_size_avg, stddev_pop(order_size_avg) AS s_order_size_avg, avg(order_number) AS m_order_number, stddev_pop(order_number) AS s_order_number, avg(order_dow) AS m_order_dow, stddev_pop(order_dow) AS s_order_dow, avg(order_hour_of_day) AS m_order_hour_of_day, stddev_pop(order_hour_of_day) AS s_order_hour_of_day, avg(days_since_prior_order) AS m_days_since_prior_order, stddev_pop(days_since_prior_order) AS s_days_since_prior_order FROM train_cands)
SELECT user_id, product_id, reordered, CASE WHEN uxp_total_bought IS NULL THEN NULL WHEN s_uxp_total_bought = 0 THEN 0.0 ELSE (uxp_total_bought - m_uxp_total_bought) / s_uxp_total_bought END AS uxp_total_bought, CASE WHEN one_shot_ratio_product IS NULL THEN NULL WHEN s_one_shot_ratio_product = 0 THEN 0.0 ELSE (one_shot_ratio_product - m_one_shot_ratio_product) / s_one_shot_ratio_product END AS one_shot_ratio_product, CASE WHEN times_last5 IS NULL THEN NULL WHEN s_times_last5 = 0 THEN 0.0 ELSE (times_last5 - m_times_last5) / s_times_last5 END AS times_last5, CASE WHEN times_last5_ratio IS NULL THEN NULL WHEN s_times_last5_ratio = 0 THEN 0.0 ELSE (times_last5_ratio - m_times_last5_ratio) / s_times_last5_ratio END AS times_last5_ratio, CASE WHEN total_orders IS NULL THEN NULL WHEN s_total_orders = 0 THEN 0.0 ELSE (total_orders - m_total_orders) / s_total_orders END AS total_orders, CASE WHEN first_order_number IS NULL THEN NULL WHEN s_first_order_number = 0 THEN 0.0 ELSE (first_order_number - m_first_order_number) / s_first_order_number END AS first_order_number, CASE WHEN reorder_ratio IS NULL THEN NULL WHEN s_reorder_ratio = 0 THEN 0.0 ELSE (reorder_ratio - m_reorder_ratio) / s_reorder_ratio END AS reorder_ratio, CASE WHEN mean_add_to_cart_order IS NULL THEN NULL WHEN s_mean_add_to_cart_order = 0 THEN 0.0 ELSE (mean_add_to_cart_order - m_mean_add_to_cart_order) / s_mean_add_to_cart_order END AS mean_add_to_cart_order, CASE WHEN order_size_avg IS NULL THEN NULL WHEN s_order_size_avg = 0 THEN 0.0 ELSE (order_size_avg - m_order_size_avg) / s_order_size_avg END AS order_size_avg, CASE WHEN order_number IS NULL THEN NULL WHEN s_order_number = 0 THEN 0.0 ELSE (order_number - m_order_number) / s_order_number END AS order_number, CASE WHEN order_dow IS NULL THEN NULL WHEN s_order_dow = 0 THEN 0.0 ELSE (order_dow - m_order_dow) / s_order_dow END AS order_dow, CASE WHEN order_hour_of_day IS NULL THEN NULL WHEN s_order_hour_of_day = 0 THEN 0.0 ELSE (order_hour_of_day - m_order_hour_of_day) / s_order_hour_of_day END AS order_hour_of_day, CASE WHEN days_since_prior_order IS NULL THEN NULL WHEN s_days_since_prior_order = 0 THEN 0.0 ELSE (days_since_prior_order - m_days_since_prior_order) / s_days_since_prior_order END AS days_since_prior_order
FROM train_cands, st
