-- uses warehouse
, co AS (
    SELECT o.customer_id, c.customer_state, c.customer_city, o.order_id, o.order_purchase_timestamp AS ts,
           sum(i.price) AS order_value
    FROM fact_orders o JOIN fact_order_items i ON i.order_id = o.order_id
    JOIN dim_customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2, 3, 4, 5
), ref AS (SELECT max(ts) + INTERVAL 1 DAY AS as_of FROM co)
SELECT customer_id,
       CAST(floor(date_diff('microsecond', max(ts), (SELECT as_of FROM ref)) / 86400000000.0) AS INTEGER)
           AS recency,
       count(DISTINCT order_id) AS frequency, CAST(sum(order_value) AS DECIMAL(20,2)) AS monetary,
       arg_min(customer_state, (ts IS NULL, -epoch_us(ts), order_id)) FILTER (WHERE customer_state IS NOT NULL)
           AS customer_state,
       arg_min(customer_city, (ts IS NULL, -epoch_us(ts), order_id)) FILTER (WHERE customer_city IS NOT NULL)
           AS customer_city
FROM co GROUP BY customer_id
