-- uses warehouse
SELECT c.customer_id, c.customer_state, c.customer_city,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(round(sum(i.price), 2) AS DECIMAL(20,2)) AS total_spent
FROM fact_orders o
JOIN dim_customers c ON c.customer_id = o.customer_id
JOIN fact_order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_id, c.customer_state, c.customer_city
ORDER BY sum(i.price) DESC, c.customer_id
LIMIT 100
