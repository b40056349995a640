WITH orders AS (SELECT DISTINCT order_id, user_id, order_number FROM basket_orders),
lines AS (
  SELECT 'prior_lines' AS line_table, * FROM prior_lines UNION ALL SELECT 'train_lines', * FROM train_lines
),
distinct_lines AS (
  SELECT line_table, order_id, product_id, user_id, order_number, min(add_to_cart_order) AS position
  FROM lines JOIN orders USING (order_id) GROUP BY ALL
),
repaired AS (
  SELECT line_table, order_id, product_id,
         row_number() OVER (PARTITION BY line_table, order_id ORDER BY position NULLS LAST, product_id) AS add_to_cart_order,
         EXISTS (SELECT 1 FROM distinct_lines e WHERE e.user_id = d.user_id AND e.product_id = d.product_id
                 AND e.order_number < d.order_number)::INT AS reordered
  FROM distinct_lines d
)
SELECT r.*, NOT EXISTS (
  SELECT 1 FROM lines l WHERE l.line_table = r.line_table AND l.order_id = r.order_id AND l.product_id = r.product_id
  AND l.add_to_cart_order = r.add_to_cart_order AND l.reordered = r.reordered) AS corrected
FROM repaired r
