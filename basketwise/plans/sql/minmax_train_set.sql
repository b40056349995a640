-- minmax_train_set: the query's expected result, stated in SQL (DuckDB dialect).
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
), st AS (SELECT min(uxp_total_bought) AS lo_uxp_total_bought, max(uxp_total_bought) AS hi_uxp_total_bought, min(one_shot_ratio_product) AS lo_one_shot_ratio_product, max(one_shot_ratio_product) AS hi_one_shot_ratio_product, min(times_last5) AS lo_times_last5, max(times_last5) AS hi_times_last5, min(times_last5_ratio) AS lo_times_last5_ratio, max(times_last5_ratio) AS hi_times_last5_ratio, min(total_orders) AS lo_total_orders, max(total_orders) AS hi_total_orders, min(first_order_number) AS lo_first_order_number, max(first_order_number) AS hi_first_order_number, min(reorder_ratio) AS lo_reorder_ratio, max(reorder_ratio) AS hi_reorder_ratio, min(mean_add_to_cart_order) AS lo_mean_add_to_cart_order, max(mean_add_to_cart_order) AS hi_mean_add_to_cart_order, min(order_size_avg) AS lo_order_size_avg, max(order_size_avg) AS hi_order_size_avg, min(order_number) AS lo_order_number, max(order_number) AS hi_order_number, min(order_dow) AS lo_order_dow, max(order_dow) AS hi_order_dow, min(order_hour_of_day) AS lo_order_hour_of_day, max(order_hour_of_day) AS hi_order_hour_of_day, min(days_since_prior_order) AS lo_days_since_prior_order, max(days_since_prior_order) AS hi_days_since_prior_order FROM train_cands)
SELECT user_id, product_id, reordered, CASE WHEN uxp_total_bought IS NULL THEN NULL WHEN hi_uxp_total_bought = lo_uxp_total_bought THEN 0.0 ELSE CAST(uxp_total_bought - lo_uxp_total_bought AS DOUBLE) / (hi_uxp_total_bought - lo_uxp_total_bought) END AS uxp_total_bought, CASE WHEN one_shot_ratio_product IS NULL THEN NULL WHEN hi_one_shot_ratio_product = lo_one_shot_ratio_product THEN 0.0 ELSE CAST(one_shot_ratio_product - lo_one_shot_ratio_product AS DOUBLE) / (hi_one_shot_ratio_product - lo_one_shot_ratio_product) END AS one_shot_ratio_product, CASE WHEN times_last5 IS NULL THEN NULL WHEN hi_times_last5 = lo_times_last5 THEN 0.0 ELSE CAST(times_last5 - lo_times_last5 AS DOUBLE) / (hi_times_last5 - lo_times_last5) END AS times_last5, CASE WHEN times_last5_ratio IS NULL THEN NULL WHEN hi_times_last5_ratio = lo_times_last5_ratio THEN 0.0 ELSE CAST(times_last5_ratio - lo_times_last5_ratio AS DOUBLE) / (hi_times_last5_ratio - lo_times_last5_ratio) END AS times_last5_ratio, CASE WHEN total_orders IS NULL THEN NULL WHEN hi_total_orders = lo_total_orders THEN 0.0 ELSE CAST(total_orders - lo_total_orders AS DOUBLE) / (hi_total_orders - lo_total_orders) END AS total_orders, CASE WHEN first_order_number IS NULL THEN NULL WHEN hi_first_order_number = lo_first_order_number THEN 0.0 ELSE CAST(first_order_number - lo_first_order_number AS DOUBLE) / (hi_first_order_number - lo_first_order_number) END AS first_order_number, CASE WHEN reorder_ratio IS NULL THEN NULL WHEN hi_reorder_ratio = lo_reorder_ratio THEN 0.0 ELSE CAST(reorder_ratio - lo_reorder_ratio AS DOUBLE) / (hi_reorder_ratio - lo_reorder_ratio) END AS reorder_ratio, CASE WHEN mean_add_to_cart_order IS NULL THEN NULL WHEN hi_mean_add_to_cart_order = lo_mean_add_to_cart_order THEN 0.0 ELSE CAST(mean_add_to_cart_order - lo_mean_add_to_cart_order AS DOUBLE) / (hi_mean_add_to_cart_order - lo_mean_add_to_cart_order) END AS mean_add_to_cart_order, CASE WHEN order_size_avg IS NULL THEN NULL WHEN hi_order_size_avg = lo_order_size_avg THEN 0.0 ELSE CAST(order_size_avg - lo_order_size_avg AS DOUBLE) / (hi_order_size_avg - lo_order_size_avg) END AS order_size_avg, CASE WHEN order_number IS NULL THEN NULL WHEN hi_order_number = lo_order_number THEN 0.0 ELSE CAST(order_number - lo_order_number AS DOUBLE) / (hi_order_number - lo_order_number) END AS order_number, CASE WHEN order_dow IS NULL THEN NULL WHEN hi_order_dow = lo_order_dow THEN 0.0 ELSE CAST(order_dow - lo_order_dow AS DOUBLE) / (hi_order_dow - lo_order_dow) END AS order_dow, CASE WHEN order_hour_of_day IS NULL THEN NULL WHEN hi_order_hour_of_day = lo_order_hour_of_day THEN 0.0 ELSE CAST(order_hour_of_day - lo_order_hour_of_day AS DOUBLE) / (hi_order_hour_of_day - lo_order_hour_of_day) END AS order_hour_of_day, CASE WHEN days_since_prior_order IS NULL THEN NULL WHEN hi_days_since_prior_order = lo_days_since_prior_order THEN 0.0 ELSE CAST(days_since_prior_order - lo_days_since_prior_order AS DOUBLE) / (hi_days_since_prior_order - lo_days_since_prior_order) END AS days_since_prior_order
FROM train_cands, st
