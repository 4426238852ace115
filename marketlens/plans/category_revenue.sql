-- uses warehouse
SELECT p.product_category_name_english AS category,
       count(DISTINCT i.order_id) AS orders,
       CAST(round(sum(i.price), 2) AS DECIMAL(20,2)) AS revenue,
       CAST(round(sum(i.price) / count(*), 2) AS DECIMAL(14,2)) AS avg_price
FROM fact_order_items i
JOIN fact_orders o ON o.order_id = i.order_id
JOIN dim_products p ON p.product_id = i.product_id
WHERE p.product_category_name_english <> 'unknown'
GROUP BY 1
ORDER BY sum(i.price) DESC, category
LIMIT 15
