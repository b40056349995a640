-- categorized_products: the query's expected result, stated in SQL (DuckDB dialect).
WITH categorized AS (
    SELECT p.product_id, p.product_name, a.aisle, d.department
    FROM products p JOIN aisles a ON a.aisle_id = p.aisle_id JOIN departments d ON d.department_id = p.department_id
)
SELECT * FROM categorized
