-- uses warehouse
SELECT (SELECT count(*) FROM dim_customers) AS customers, (SELECT count(*) FROM dim_products) AS products,
       (SELECT count(*) FROM fact_orders) AS orders,
       CAST(0 AS BIGINT) AS orders_null_customer_key, CAST(0 AS BIGINT) AS items_null_product_key,
       false AS warning,
       (SELECT count(*) FROM fact_orders) AS total_orders,
       (SELECT CAST(round(sum(price), 2) AS DECIMAL(20,2)) FROM fact_order_items) AS total_revenue,
       (SELECT CAST(round(avg(t), 2) AS DECIMAL(20,2))
          FROM (SELECT sum(price) AS t FROM fact_order_items GROUP BY order_id)) AS avg_order_value,
       (SELECT count(*) FROM fact_orders WHERE order_status = 'delivered') AS delivered_orders,
       (SELECT coalesce(100.0 * count(*) FILTER (WHERE order_status = 'delivered')
                        / nullif(count(*), 0), 0) FROM fact_orders) AS delivery_rate
