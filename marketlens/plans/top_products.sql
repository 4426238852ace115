-- uses warehouse
SELECT i.product_id, min(d.product_category_name_english) AS category, count(*) AS lines
FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
JOIN dim_products d ON d.product_id = i.product_id
WHERE o.order_status = 'delivered'
GROUP BY i.product_id ORDER BY lines DESC, i.product_id LIMIT 10
