-- uses warehouse
SELECT count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT o.customer_id) AS total_customers,
       CAST(round(sum(i.price), 2) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(sum(i.freight_value), 2) AS DECIMAL(20,2)) AS total_freight,
       CAST(round(sum(i.price) / count(*), 2) AS DECIMAL(14,2)) AS avg_item_price,
       CAST(round(sum(i.price) / nullif(count(DISTINCT o.order_id), 0), 2) AS DECIMAL(20,2))
           AS avg_order_value
FROM fact_orders o
JOIN fact_order_items i ON i.order_id = o.order_id
JOIN dim_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
