WITH s AS (SELECT order_id, count(*) AS n FROM mkt_order_items GROUP BY order_id)
SELECT CAST(avg(n) AS DOUBLE) AS mean_items,
       CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_items,
       CAST(max(n) AS BIGINT) AS max_items
FROM s
