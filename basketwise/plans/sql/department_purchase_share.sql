-- department_purchase_share: the query's expected result, stated in SQL (DuckDB dialect).
WITH categorized AS (
    SELECT p.product_id, p.product_name, a.aisle, d.department
    FROM products p JOIN aisles a ON a.aisle_id = p.aisle_id JOIN departments d ON d.department_id = p.department_id
), lines AS (SELECT DISTINCT order_id, product_id FROM prior_lines),
per AS (SELECT c.department, count(*) AS lines FROM lines l JOIN categorized c USING (product_id) GROUP BY c.department)
SELECT department, lines, lines / sum(lines) OVER () AS share FROM per
