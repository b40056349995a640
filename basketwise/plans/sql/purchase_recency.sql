WITH orders AS (
  SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order,
         lower(trim(eval_set, E' \t')) AS eval_set
  FROM basket_orders
),
latest AS (SELECT user_id, max(order_number) AS last FROM orders WHERE eval_set = 'prior' GROUP BY user_id),
held AS (
  SELECT user_id, product_id, order_number
  FROM (SELECT DISTINCT order_id, product_id FROM prior_lines) JOIN orders USING (order_id)
  WHERE eval_set = 'prior'
),
pairs AS (
  SELECT user_id, product_id, max(order_number) AS bought, max(last) AS last,
         count(*) FILTER (WHERE order_number > last - 5) AS times
  FROM held JOIN latest USING (user_id) GROUP BY user_id, product_id
)
SELECT user_id, product_id, times AS times_last5_prior, times / 5.0::DOUBLE AS times_last5_prior_ratio,
       (last - bought)::INT AS orders_since_last,
       (SELECT coalesce(sum(days_since_prior_order::DOUBLE), 0.0) FROM orders o
        WHERE o.user_id = p.user_id AND o.order_number > p.bought) AS days_since_last
FROM pairs p
