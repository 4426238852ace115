WITH b AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM mkt_orders
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) FILTER (WHERE n = 1) AS one_order,
       count(*) FILTER (WHERE n >= 2) AS repeat,
       100.0 * count(*) FILTER (WHERE n = 1) / nullif(count(*), 0) AS one_order_percent,
       100.0 * count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0) AS repeat_percent,
       CAST(max(n) AS BIGINT) AS max_orders
FROM b
