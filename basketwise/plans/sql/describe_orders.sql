-- describe_orders: the query's expected result, stated in SQL (DuckDB dialect).
WITH text AS (
    SELECT 'eval_set' AS column_name, sum(n) AS count, count(*) AS "unique",
           arg_min(eval_set, (-n, eval_set)) AS top, max(n) AS freq
    FROM (SELECT eval_set, count(*) AS n FROM basket_orders WHERE eval_set IS NOT NULL GROUP BY eval_set)
), num AS (
SELECT 'order_id' AS column_name, count(order_id) AS count, avg(order_id) AS mean, stddev_samp(order_id) AS std,
       CAST(min(order_id) AS DOUBLE) AS min, quantile_cont(order_id, 0.25) AS q25, quantile_cont(order_id, 0.5) AS q50,
       quantile_cont(order_id, 0.75) AS q75, CAST(max(order_id) AS DOUBLE) AS max FROM basket_orders
UNION ALL
SELECT 'user_id' AS column_name, count(user_id) AS count, avg(user_id) AS mean, stddev_samp(user_id) AS std,
       CAST(min(user_id) AS DOUBLE) AS min, quantile_cont(user_id, 0.25) AS q25, quantile_cont(user_id, 0.5) AS q50,
       quantile_cont(user_id, 0.75) AS q75, CAST(max(user_id) AS DOUBLE) AS max FROM basket_orders
UNION ALL
SELECT 'order_number' AS column_name, count(order_number) AS count, avg(order_number) AS mean, stddev_samp(order_number) AS std,
       CAST(min(order_number) AS DOUBLE) AS min, quantile_cont(order_number, 0.25) AS q25, quantile_cont(order_number, 0.5) AS q50,
       quantile_cont(order_number, 0.75) AS q75, CAST(max(order_number) AS DOUBLE) AS max FROM basket_orders
UNION ALL
SELECT 'order_dow' AS column_name, count(order_dow) AS count, avg(order_dow) AS mean, stddev_samp(order_dow) AS std,
       CAST(min(order_dow) AS DOUBLE) AS min, quantile_cont(order_dow, 0.25) AS q25, quantile_cont(order_dow, 0.5) AS q50,
       quantile_cont(order_dow, 0.75) AS q75, CAST(max(order_dow) AS DOUBLE) AS max FROM basket_orders
UNION ALL
SELECT 'order_hour_of_day' AS column_name, count(order_hour_of_day) AS count, avg(order_hour_of_day) AS mean, stddev_samp(order_hour_of_day) AS std,
       CAST(min(order_hour_of_day) AS DOUBLE) AS min, quantile_cont(order_hour_of_day, 0.25) AS q25, quantile_cont(order_hour_of_day, 0.5) AS q50,
       quantile_cont(order_hour_of_day, 0.75) AS q75, CAST(max(order_hour_of_day) AS DOUBLE) AS max FROM basket_orders
UNION ALL
SELECT 'days_since_prior_order' AS column_name, count(days_since_prior_order) AS count, avg(days_since_prior_order) AS mean, stddev_samp(days_since_prior_order) AS std,
       CAST(min(days_since_prior_order) AS DOUBLE) AS min, quantile_cont(days_since_prior_order, 0.25) AS q25, quantile_cont(days_since_prior_order, 0.5) AS q50,
       quantile_cont(days_since_prior_order, 0.75) AS q75, CAST(max(days_since_prior_order) AS DOUBLE) AS max FROM basket_orders
)
SELECT column_name, count, "unique", top, freq, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min,
       NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max FROM text
UNION ALL
SELECT column_name, count, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, mean, std, min, q25, q50, q75, max FROM num
