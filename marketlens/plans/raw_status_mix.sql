SELECT order_status, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM mkt_orders WHERE order_status IS NOT NULL) AS percent
FROM mkt_orders WHERE order_status IS NOT NULL GROUP BY order_status
