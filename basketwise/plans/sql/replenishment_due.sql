WITH orders AS (
  SELECT DISTINCT order_id, user_id, order_number, coalesce(days_since_prior_order, 0)::DOUBLE AS gap,
         lower(trim(eval_set, E' \t')) AS eval_set
  FROM basket_orders
),
dated AS (
  SELECT o.*, (SELECT sum(gap) FROM orders e WHERE e.user_id = o.user_id AND e.order_number <= o.order_number) AS day
  FROM orders o
),
latest AS (SELECT user_id, max_by(day, order_number) AS today FROM dated GROUP BY user_id),
held AS (
  SELECT user_id, product_id, order_number, day,
         day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS cycle
  FROM (SELECT DISTINCT order_id, product_id FROM prior_lines) JOIN dated USING (order_id)
  WHERE eval_set = 'prior'
)
SELECT user_id, product_id, count(*) AS purchases, median(cycle) AS cycle_days,
       any_value(today) - max_by(day, order_number) AS days_since_last,
       any_value(today) - max_by(day, order_number) >= median(cycle) AS due
FROM held JOIN latest USING (user_id) GROUP BY user_id, product_id HAVING count(*) > 1
