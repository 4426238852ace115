-- uses warehouse
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       CAST(round(avg(delivery_time_days), 2) AS DECIMAL(12,2)) AS avg_delivery_days
FROM fact_orders
WHERE delivery_time_days IS NOT NULL
