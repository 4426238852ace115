WITH t AS (
    SELECT try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts FROM mkt_orders
    WHERE regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT strftime(ts, '%Y-%m') AS year_month, count(*) AS order_count
FROM t WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
