SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20,2)) AS total_freight,
       CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DECIMAL(21,2))
           AS combined_total,
       count(*) AS total_items,
       CAST(round(sum(price) / nullif(count(*), 0), 2) AS DECIMAL(20,2)) AS avg_item_price
FROM mkt_order_items
