WITH held AS (SELECT DISTINCT order_id, product_id FROM prior_lines),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, pair_orders / total.n::DOUBLE AS support,
       (pair_orders / total.n::DOUBLE) / ((x.n / total.n::DOUBLE) * (y.n / total.n::DOUBLE)) AS lift
FROM pairs, total, single x, single y
WHERE x.product_id = product_a AND y.product_id = product_b AND 1000 * pair_orders >= total.n
