-- uses warehouse
SELECT order_status, count(*) AS orders,
       CAST(round(100.0 * count(*) / (SELECT count(*) FROM fact_orders), 2) AS DECIMAL(10,2))
           AS percentage
FROM fact_orders
GROUP BY order_status
