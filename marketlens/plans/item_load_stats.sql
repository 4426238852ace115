-- uses warehouse
SELECT count(*) AS total_items,
       CAST(round(sum(price), 2) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(sum(price) / count(*), 2) AS DECIMAL(14,2)) AS avg_item_price
FROM fact_order_items
