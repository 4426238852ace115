-- uses warehouse
, p AS (
    SELECT d.product_category_name_english AS category
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    JOIN dim_products d ON d.product_id = i.product_id
    WHERE o.order_status = 'delivered'
)
SELECT category, count(*) AS lines, 100.0 * count(*) / (SELECT count(*) FROM p) AS percent
FROM p GROUP BY category ORDER BY lines DESC, category LIMIT 10
