-- department_reorder_share: the query's expected result, stated in SQL (DuckDB dialect).
WITH prior_c AS (
    -- one row per (order_id, product_id): the smallest non-null cart position wins
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
        FROM prior_lines)
    WHERE rn = 1
),
categorized AS (
    SELECT p.product_id, p.product_name, a.aisle, d.department
    FROM products p JOIN aisles a ON a.aisle_id = p.aisle_id JOIN departments d ON d.department_id = p.department_id
)
SELECT c.department, count(*) AS lines, sum(l.reordered) / count(l.reordered) AS reorder_share
FROM prior_c l JOIN categorized c USING (product_id) GROUP BY c.department
