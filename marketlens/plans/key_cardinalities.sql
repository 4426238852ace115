SELECT (SELECT count(DISTINCT order_id) FROM mkt_orders) AS unique_orders,
       (SELECT count(DISTINCT customer_id) FROM mkt_orders) AS unique_customers,
       (SELECT count(DISTINCT product_id) FROM mkt_order_items) AS unique_products,
       (SELECT count(DISTINCT seller_id) FROM mkt_order_items) AS unique_sellers
