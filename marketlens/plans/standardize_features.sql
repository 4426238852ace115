-- uses warehouse
, co AS (
    SELECT o.customer_id, c.customer_state, c.customer_city, o.order_id, o.order_purchase_timestamp AS ts,
           sum(i.price) AS order_value
    FROM fact_orders o JOIN fact_order_items i ON i.order_id = o.order_id
    JOIN dim_customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2, 3, 4, 5
), ref AS (SELECT max(ts) + INTERVAL 1 DAY AS as_of FROM co),
r AS (
    SELECT customer_id,
           CAST(floor(date_diff('microsecond', max(ts), (SELECT as_of FROM ref)) / 86400000000.0) AS INTEGER)
               AS recency,
           count(DISTINCT order_id) AS frequency, CAST(sum(order_value) AS DECIMAL(20,2)) AS monetary,
           arg_min(customer_state, (ts IS NULL, -epoch_us(ts), order_id)) FILTER (WHERE customer_state IS NOT NULL)
               AS customer_state,
           arg_min(customer_city, (ts IS NULL, -epoch_us(ts), order_id)) FILTER (WHERE customer_city IS NOT NULL)
               AS customer_city
    FROM co GROUP BY customer_id
), mq AS (
    SELECT quantile_cont(monetary, 0.25) AS q1, quantile_cont(monetary, 0.75) AS q3 FROM r
), s1 AS (
    SELECT r.* FROM r, mq
    WHERE r.monetary BETWEEN mq.q1 - 2 * (mq.q3 - mq.q1) AND mq.q3 + 2 * (mq.q3 - mq.q1)
), rq AS (
    SELECT quantile_cont(recency, 0.25) AS q1, quantile_cont(recency, 0.75) AS q3 FROM s1
)
, clean AS (
    SELECT s1.* FROM s1, rq
    WHERE s1.recency BETWEEN rq.q1 - 1.5 * (rq.q3 - rq.q1) AND rq.q3 + 1.5 * (rq.q3 - rq.q1)
), st AS (
    SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
           avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS sm FROM clean
)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm ELSE 0.0 END AS monetary_z
FROM clean, st
