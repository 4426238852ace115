-- uses warehouse
, purchases AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id,
           d.product_category_name_english AS category, i.price, o.order_purchase_timestamp
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    JOIN dim_products d ON d.product_id = i.product_id
    WHERE o.order_status = 'delivered'
), step1 AS (
    SELECT * FROM purchases WHERE product_id IN (
        SELECT product_id FROM purchases GROUP BY product_id HAVING count(*) >= 5)
), chosen AS (
    SELECT customer_id FROM step1 GROUP BY customer_id
    ORDER BY count(*) DESC, customer_id LIMIT 10000
), active AS (
    SELECT * FROM step1 WHERE customer_id IN (SELECT customer_id FROM chosen)
), x AS (
    SELECT customer_id, product_id, count(*) AS w FROM active GROUP BY 1, 2
), norms AS (
    SELECT product_id, sqrt(sum(w * w)) AS norm FROM x GROUP BY 1
), sim AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           sum(a.w * b.w) / (na.norm * nb.norm) AS similarity
    FROM x a JOIN x b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    JOIN norms na ON na.product_id = a.product_id JOIN norms nb ON nb.product_id = b.product_id
    GROUP BY a.product_id, b.product_id, na.norm, nb.norm
), m AS (
    SELECT order_id, product_id, count(*) AS m FROM purchases GROUP BY 1, 2
), baskets AS (
    SELECT * FROM m WHERE order_id IN (SELECT order_id FROM m GROUP BY order_id HAVING sum(m) > 1)
), items AS (
    SELECT product_id, sum(m) AS item_count FROM baskets GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           sum(CASE WHEN a.product_id = b.product_id THEN a.m * (a.m - 1) / 2 ELSE a.m * b.m END)
               AS pair_count
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <= b.product_id
    GROUP BY 1, 2
), pair_rows AS (
    SELECT p.product_a, p.product_b, CAST(p.pair_count AS BIGINT) AS pair_count,
           CAST(ia.item_count AS BIGINT) AS item_count_a, CAST(ib.item_count AS BIGINT) AS item_count_b,
           (SELECT count(DISTINCT order_id) FROM baskets) AS baskets
    FROM pairs p JOIN items ia ON ia.product_id = p.product_a JOIN items ib ON ib.product_id = p.product_b
    WHERE p.pair_count > 0
), top_pairs AS (
    SELECT * FROM pair_rows ORDER BY pair_count DESC, product_a, product_b LIMIT 1000
), rules AS (
    SELECT product_a, product_b, CAST(pair_count AS DOUBLE) / baskets AS support,
           CAST(pair_count AS DOUBLE) / item_count_a AS confidence_a_to_b,
           CAST(pair_count AS DOUBLE) / item_count_b AS confidence_b_to_a,
           CAST(pair_count AS DOUBLE) * baskets / (item_count_a * item_count_b) AS lift, pair_count
    FROM top_pairs
    WHERE CAST(pair_count AS DOUBLE) / baskets >= 0.001
      AND CAST(pair_count AS DOUBLE) * baskets / (item_count_a * item_count_b) > 1.5
)
SELECT * FROM active
