-- uses warehouse
, co AS (
    SELECT o.customer_id, c.customer_state, c.customer_city, o.order_id, o.order_purchase_timestamp AS ts,
           sum(i.price) AS order_value
    FROM fact_orders o JOIN fact_order_items i ON i.order_id = o.order_id
    JOIN dim_customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2, 3, 4, 5
), ref AS (SELECT max(ts) + INTERVAL 1 DAY AS as_of FROM co)
, r AS (
SELECT customer_id,
       CAST(floor(date_diff('microsecond', max(ts), (SELECT as_of FROM ref)) / 86400000000.0) AS INTEGER)
           AS recency,
       count(DISTINCT order_id) AS frequency, CAST(sum(order_value) AS DECIMAL(20,2)) AS monetary,
       arg_min(customer_state, (ts IS NULL, -epoch_us(ts), order_id)) FILTER (WHERE customer_state IS NOT NULL)
           AS customer_state,
       arg_min(customer_city, (ts IS NULL, -epoch_us(ts), order_id)) FILTER (WHERE customer_city IS NOT NULL)
           AS customer_city
FROM co GROUP BY customer_id

), f AS (
    SELECT 'recency' AS name, 0 AS i UNION ALL SELECT 'frequency', 1 UNION ALL SELECT 'monetary', 2
), long AS (
    SELECT customer_id, 0 AS i, CAST(recency AS DOUBLE) AS v FROM r
    UNION ALL SELECT customer_id, 1, CAST(frequency AS DOUBLE) FROM r
    UNION ALL SELECT customer_id, 2, CAST(monetary AS DOUBLE) FROM r
), pairs AS (
    SELECT a.i AS ia, b.i AS ib,
           covar_samp(a.v, b.v) AS cov, stddev_samp(a.v) AS sa, stddev_samp(b.v) AS sb
    FROM long a JOIN long b ON a.customer_id = b.customer_id
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY a.i, b.i
)
SELECT fa.name AS a, fb.name AS b,
       CASE WHEN sa IS NULL OR sb IS NULL OR sa = 0 OR sb = 0 THEN NULL
            WHEN ia = ib THEN 1.0
            ELSE greatest(-1.0, least(1.0, cov / (sa * sb))) END AS r
FROM pairs JOIN f fa ON fa.i = ia JOIN f fb ON fb.i = ib
