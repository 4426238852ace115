WITH v AS (SELECT order_id, sum(price) AS value FROM mkt_order_items GROUP BY order_id)
SELECT CAST(avg(value) AS DOUBLE) AS mean_value,
       CAST(quantile_cont(CAST(value AS DOUBLE), 0.5) AS DOUBLE) AS median_value,
       CAST(min(value) AS DECIMAL(20,2)) AS min_value, CAST(max(value) AS DECIMAL(20,2)) AS max_value
FROM v
