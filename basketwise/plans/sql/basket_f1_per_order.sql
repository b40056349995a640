-- basket_f1_per_order: the query's expected result, stated in SQL (DuckDB dialect).
WITH RECURSIVE orders_c AS (
    -- distinct orders, eval_set trimmed of blanks and tabs and lower-cased
    SELECT order_id, user_id, lower(trim(eval_set, ' ' || chr(9))) AS eval_set, order_number,
           order_dow, order_hour_of_day, days_since_prior_order
    FROM (SELECT DISTINCT * FROM basket_orders)
),
prior_c AS (
    -- one row per (order_id, product_id): the smallest non-null cart position wins
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
        FROM prior_lines)
    WHERE rn = 1
),
train_c AS (
    SELECT order_id, product_id, add_to_cart_order, reordered FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
        FROM train_lines)
    WHERE rn = 1
),
known AS (
    SELECT l.order_id, l.product_id, o.user_id, o.order_number
    FROM prior_c l JOIN orders_c o USING (order_id)
),
totals AS (
    SELECT user_id, CAST(max(order_number) AS INTEGER) AS total_orders FROM orders_c GROUP BY user_id
),
pairs AS (
    SELECT k.user_id, k.product_id, count(*) AS uxp_total_bought,
           CAST(min(k.order_number) AS INTEGER) AS first_order_number,
           count(*) FILTER (WHERE t.total_orders - k.order_number + 1 <= 5) AS recent
    FROM known k JOIN totals t USING (user_id)
    GROUP BY k.user_id, k.product_id
),
one_shot AS (
    SELECT product_id, count(*) FILTER (WHERE uxp_total_bought = 1) AS ones, count(*) AS buyers
    FROM pairs GROUP BY product_id
),
rates AS (
    SELECT product_id, avg(reordered) AS reorder_ratio, avg(add_to_cart_order) AS mean_add_to_cart_order
    FROM prior_c GROUP BY product_id
),
sizes AS (
    SELECT o.user_id, avg(coalesce(s.n, 0)) AS order_size_avg
    FROM orders_c o LEFT JOIN (SELECT order_id, count(*) AS n FROM prior_c GROUP BY order_id) s USING (order_id)
    GROUP BY o.user_id
),
uxp AS (
    SELECT p.user_id, p.product_id, p.uxp_total_bought,
           CASE WHEN os.ones > 0 THEN os.ones / os.buyers END AS one_shot_ratio_product,
           nullif(p.recent, 0) AS times_last5,
           CAST(nullif(p.recent, 0) AS DOUBLE) / 5 AS times_last5_ratio,
           t.total_orders, p.first_order_number, r.reorder_ratio, r.mean_add_to_cart_order, s.order_size_avg
    FROM pairs p JOIN totals t USING (user_id)
    LEFT JOIN one_shot os USING (product_id)
    LEFT JOIN rates r USING (product_id)
    LEFT JOIN sizes s USING (user_id)
),
features AS (
    SELECT user_id, product_id, uxp_total_bought,
           coalesce(one_shot_ratio_product, 0) AS one_shot_ratio_product,
           coalesce(times_last5, 0) AS times_last5,
           coalesce(times_last5_ratio, 0) AS times_last5_ratio,
           total_orders, first_order_number, reorder_ratio, mean_add_to_cart_order, order_size_avg
    FROM uxp
),
train_cands AS (
    SELECT f.*, o.order_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
           CAST(coalesce(t.reordered, 0) AS INTEGER) AS reordered
    FROM features f
    JOIN orders_c o ON o.user_id = f.user_id AND o.eval_set = 'train'
    LEFT JOIN train_c t ON t.order_id = o.order_id AND t.product_id = f.product_id
),
test_cands AS (
    SELECT o.order_id, f.*, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
    FROM features f
    JOIN orders_c o ON o.user_id = f.user_id AND o.eval_set = 'test'
),
scores AS (
    SELECT order_id, user_id, product_id, 'train' AS eval_set,
           least(0.95, 0.01 + 0.25 * times_last5_ratio + 0.15 * uxp_total_bought / total_orders
                 + 0.1 * coalesce(reorder_ratio, 0)) AS p
    FROM train_cands
    UNION ALL
    SELECT order_id, user_id, product_id, 'test' AS eval_set,
           least(0.95, 0.01 + 0.25 * times_last5_ratio + 0.15 * uxp_total_bought / total_orders
                 + 0.1 * coalesce(reorder_ratio, 0)) AS p
    FROM test_cands
),
ranked AS (
    -- candidates in decision order: p descending, then product_id ascending
    SELECT order_id, product_id, p,
           row_number() OVER (PARTITION BY order_id ORDER BY p DESC, product_id ASC) AS i,
           count(*) OVER (PARTITION BY order_id) AS n
    FROM scores WHERE eval_set = 'train'
),
pre(order_id, k, dist) AS (
    -- distribution of reorders among the first k candidates
    SELECT DISTINCT order_id, 0, [1.0::DOUBLE] FROM ranked
    UNION ALL
    SELECT pre.order_id, pre.k + 1,
           list_transform(range(len(pre.dist) + 1),
               lambda a: (CASE WHEN a < len(pre.dist) THEN pre.dist[a + 1] ELSE 0 END) * (1 - r.p)
                       + (CASE WHEN a > 0 THEN pre.dist[a] ELSE 0 END) * r.p)
    FROM pre JOIN ranked r ON r.order_id = pre.order_id AND r.i = pre.k + 1
),
suf(order_id, k, dist) AS (
    -- distribution of reorders among candidates k+1..n
    SELECT DISTINCT order_id, n, [1.0::DOUBLE] FROM ranked
    UNION ALL
    SELECT suf.order_id, suf.k - 1,
           list_transform(range(len(suf.dist) + 1),
               lambda b: (CASE WHEN b < len(suf.dist) THEN suf.dist[b + 1] ELSE 0 END) * (1 - r.p)
                       + (CASE WHEN b > 0 THEN suf.dist[b] ELSE 0 END) * r.p)
    FROM suf JOIN ranked r ON r.order_id = suf.order_id AND r.i = suf.k
    WHERE suf.k > 0
),
pnone AS (
    SELECT order_id, product(1 - p) AS p_none FROM ranked GROUP BY order_id
),
cells AS (
    SELECT pre.order_id, pre.k, a.a, pre.dist[a.a + 1] AS wa, b.b, suf.dist[b.b + 1] AS wb
    FROM pre JOIN suf ON suf.order_id = pre.order_id AND suf.k = pre.k,
         LATERAL (SELECT unnest(range(len(pre.dist))) AS a) a,
         LATERAL (SELECT unnest(range(len(suf.dist))) AS b) b
),
etable AS (
    SELECT c.order_id, c.k,
           sum(CASE WHEN c.a > 0 THEN c.wa * c.wb * 2 * c.a / (c.k + c.a + c.b) ELSE 0 END) AS e1,
           sum(CASE WHEN c.a > 0 THEN c.wa * c.wb * 2 * c.a / (c.k + 1 + c.a + c.b) ELSE 0 END)
               + 2 * any_value(pn.p_none) / (2 + c.k) AS e0
    FROM cells c JOIN pnone pn USING (order_id)
    GROUP BY c.order_id, c.k
),
best AS (
    SELECT order_id, k, with_none, v AS expected_f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, with_none DESC, k ASC) AS rk
        FROM (SELECT order_id, k, true AS with_none, round(e0, 12) AS v FROM etable
              UNION ALL SELECT order_id, k, false AS with_none, round(e1, 12) AS v FROM etable))
    WHERE rk = 1
),
baskets AS (
    SELECT b.order_id, b.k, b.with_none,
           CASE WHEN b.k = 0 THEN 'None'
                ELSE string_agg(CAST(r.product_id AS VARCHAR), ' ' ORDER BY r.i) END AS products,
           list(r.product_id ORDER BY r.i) FILTER (WHERE r.i <= b.k) AS basket
    FROM best b JOIN ranked r ON r.order_id = b.order_id AND (r.i <= b.k OR b.k = 0)
    GROUP BY b.order_id, b.k, b.with_none
), truth AS (
    SELECT o.order_id, list(DISTINCT CAST(l.product_id AS VARCHAR)) FILTER (WHERE l.reordered = 1) AS t
    FROM (SELECT DISTINCT order_id FROM orders_c WHERE eval_set = 'train') o
    LEFT JOIN train_lines l USING (order_id)
    GROUP BY o.order_id
), tokens AS (
    SELECT tr.order_id,
           CASE WHEN tr.t IS NULL OR len(tr.t) = 0 THEN ['None'] ELSE tr.t END AS truth,
           CASE WHEN b.basket IS NULL OR len(b.basket) = 0 THEN ['None']
                ELSE list_transform(b.basket, lambda x: CAST(x AS VARCHAR)) END AS pred
    FROM truth tr LEFT JOIN baskets b USING (order_id)
), counts AS (
    SELECT order_id, len(list_intersect(pred, truth)) AS tp,
           len(list_distinct(pred)) - len(list_intersect(pred, truth)) AS fp,
           len(list_distinct(truth)) - len(list_intersect(pred, truth)) AS fn
    FROM tokens
)
SELECT order_id, CAST(tp AS INTEGER) AS tp, CAST(fp AS INTEGER) AS fp, CAST(fn AS INTEGER) AS fn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM counts
