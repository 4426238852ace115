WITH d AS (
    SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS dl
    FROM mkt_orders WHERE order_status = 'delivered'
), days AS (
    SELECT CAST(floor(date_diff('microsecond', p, dl) / 86400000000.0) AS INTEGER) AS n FROM d
)
SELECT count(*) AS delivered_orders, CAST(avg(n) AS DOUBLE) AS mean_days,
       CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_days,
       CAST(min(n) AS INTEGER) AS min_days, CAST(max(n) AS INTEGER) AS max_days
FROM days
