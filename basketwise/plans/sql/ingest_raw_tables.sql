-- ingest_raw_tables: the query's expected result, stated in SQL (DuckDB dialect).
SELECT 'basket_orders' AS table_name, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(lower(trim(eval_set, ' ' || chr(9))) NOT IN ('prior', 'train', 'test') OR order_number < 1 OR order_dow NOT BETWEEN 0 AND 6 OR order_hour_of_day NOT BETWEEN 0 AND 23 OR days_since_prior_order NOT BETWEEN 0 AND 30, false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(lower(trim(eval_set, ' ' || chr(9))) NOT IN ('prior', 'train', 'test') OR order_number < 1 OR order_dow NOT BETWEEN 0 AND 6 OR order_hour_of_day NOT BETWEEN 0 AND 23 OR days_since_prior_order NOT BETWEEN 0 AND 30, false)) AS rows_written
FROM (SELECT *, count(*) AS copies FROM basket_orders GROUP BY ALL)
UNION ALL
SELECT 'prior_lines' AS table_name, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(add_to_cart_order < 1 OR reordered NOT IN (0, 1), false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(add_to_cart_order < 1 OR reordered NOT IN (0, 1), false)) AS rows_written
FROM (SELECT *, count(*) AS copies FROM prior_lines GROUP BY ALL)
UNION ALL
SELECT 'train_lines' AS table_name, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(add_to_cart_order < 1 OR reordered NOT IN (0, 1), false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(add_to_cart_order < 1 OR reordered NOT IN (0, 1), false)) AS rows_written
FROM (SELECT *, count(*) AS copies FROM train_lines GROUP BY ALL)
UNION ALL
SELECT 'products' AS table_name, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(false, false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(false, false)) AS rows_written
FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
UNION ALL
SELECT 'aisles' AS table_name, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(false, false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(false, false)) AS rows_written
FROM (SELECT *, count(*) AS copies FROM aisles GROUP BY ALL)
UNION ALL
SELECT 'departments' AS table_name, sum(copies) AS rows_read, sum(copies - 1) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(false, false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(false, false)) AS rows_written
FROM (SELECT *, count(*) AS copies FROM departments GROUP BY ALL)
