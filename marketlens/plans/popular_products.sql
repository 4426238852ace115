-- uses warehouse
SELECT i.product_id, count(DISTINCT o.customer_id) AS unique_customers, count(*) AS purchase_count,
       min(d.product_category_name_english) AS category
FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
JOIN dim_products d ON d.product_id = i.product_id
WHERE o.order_status = 'delivered'
GROUP BY i.product_id ORDER BY purchase_count DESC, i.product_id LIMIT 100
