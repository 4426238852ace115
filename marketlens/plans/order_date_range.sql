WITH t AS (
    SELECT try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts FROM mkt_orders
    WHERE regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT min(ts) AS first_purchase, max(ts) AS last_purchase,
       CAST(floor(date_diff('microsecond', min(ts), max(ts)) / 86400000000.0) AS INTEGER) AS span_days,
       floor(date_diff('microsecond', min(ts), max(ts)) / 86400000000.0) / 365.0 AS span_years
FROM t WHERE ts IS NOT NULL
