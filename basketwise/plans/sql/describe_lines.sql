-- describe_lines: the query's expected result, stated in SQL (DuckDB dialect).
SELECT 'order_id' AS column_name, count(order_id) AS count, avg(order_id) AS mean, stddev_samp(order_id) AS std,
       CAST(min(order_id) AS DOUBLE) AS min, quantile_cont(order_id, 0.25) AS q25, quantile_cont(order_id, 0.5) AS q50,
       quantile_cont(order_id, 0.75) AS q75, CAST(max(order_id) AS DOUBLE) AS max FROM prior_lines
UNION ALL
SELECT 'product_id' AS column_name, count(product_id) AS count, avg(product_id) AS mean, stddev_samp(product_id) AS std,
       CAST(min(product_id) AS DOUBLE) AS min, quantile_cont(product_id, 0.25) AS q25, quantile_cont(product_id, 0.5) AS q50,
       quantile_cont(product_id, 0.75) AS q75, CAST(max(product_id) AS DOUBLE) AS max FROM prior_lines
UNION ALL
SELECT 'add_to_cart_order' AS column_name, count(add_to_cart_order) AS count, avg(add_to_cart_order) AS mean, stddev_samp(add_to_cart_order) AS std,
       CAST(min(add_to_cart_order) AS DOUBLE) AS min, quantile_cont(add_to_cart_order, 0.25) AS q25, quantile_cont(add_to_cart_order, 0.5) AS q50,
       quantile_cont(add_to_cart_order, 0.75) AS q75, CAST(max(add_to_cart_order) AS DOUBLE) AS max FROM prior_lines
UNION ALL
SELECT 'reordered' AS column_name, count(reordered) AS count, avg(reordered) AS mean, stddev_samp(reordered) AS std,
       CAST(min(reordered) AS DOUBLE) AS min, quantile_cont(reordered, 0.25) AS q25, quantile_cont(reordered, 0.5) AS q50,
       quantile_cont(reordered, 0.75) AS q75, CAST(max(reordered) AS DOUBLE) AS max FROM prior_lines
