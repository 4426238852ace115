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

), long AS (
    SELECT 'recency' AS feature, 50 AS bins, CAST(recency AS DOUBLE) AS x FROM r WHERE recency IS NOT NULL
    UNION ALL SELECT 'frequency', 30, CAST(frequency AS DOUBLE) FROM r WHERE frequency IS NOT NULL
    UNION ALL SELECT 'monetary', 50, CAST(monetary AS DOUBLE) FROM r WHERE monetary IS NOT NULL
), st AS (
    SELECT feature, any_value(bins) AS bins,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM long GROUP BY feature
), grid AS (
    SELECT st.feature, g.bin, st.lo + g.bin * ((st.hi - st.lo) / st.bins) AS low,
           st.lo + (g.bin + 1) * ((st.hi - st.lo) / st.bins) AS high
    FROM st, range(0, 50) g(bin) WHERE g.bin < st.bins
), raw_bin AS (
    SELECT l.feature, l.x, st.bins, st.lo, (st.hi - st.lo) / st.bins AS w,
           CAST(floor((l.x - st.lo) / ((st.hi - st.lo) / st.bins)) AS INTEGER) AS b
    FROM long l JOIN st ON st.feature = l.feature
), assigned AS (
    SELECT feature,
           least(bins - 1, greatest(0,
               CASE WHEN x < lo + b * w THEN b - 1
                    WHEN x >= lo + b * w + w AND b < bins - 1 THEN b + 1
                    ELSE b END)) AS bin
    FROM raw_bin
)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin, g.low, g.high,
       (SELECT count(*) FROM assigned a WHERE a.feature = g.feature AND a.bin = g.bin) AS n
FROM grid g
