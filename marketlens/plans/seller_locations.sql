-- uses warehouse
SELECT s.seller_state, s.seller_city, count(DISTINCT i.order_id) AS orders,
       CAST(round(sum(i.price), 2) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items i
JOIN dim_sellers s ON s.seller_id = i.seller_id
GROUP BY s.seller_state, s.seller_city
ORDER BY sum(i.price) DESC, s.seller_state, s.seller_city
LIMIT 10
