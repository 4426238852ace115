-- uses warehouse
SELECT d.year, d.month, trim(d.month_name) AS month_name,
       CAST(round(sum(i.price), 2) AS DECIMAL(20,2)) AS revenue
FROM fact_orders o
JOIN dim_date d ON d.date_key = o.purchase_date_key
JOIN fact_order_items i ON i.order_id = o.order_id
GROUP BY d.year, d.month, d.month_name
ORDER BY sum(i.price) DESC, d.year, d.month
LIMIT 1
