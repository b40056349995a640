-- product_reorder_rates: the query's expected result, stated in SQL (DuckDB dialect).
WITH prior_c AS (
    -- one row per (order_id, product_id): the smallest non-null cart position wins
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
        FROM prior_lines)
    WHERE rn = 1
)
SELECT product_id, avg(reordered) AS reorder_ratio, avg(add_to_cart_order) AS mean_add_to_cart_order
FROM prior_c GROUP BY product_id
