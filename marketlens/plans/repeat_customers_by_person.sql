-- uses warehouse
, b AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM mkt_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
    WHERE c.customer_unique_id IS NOT NULL
    GROUP BY c.customer_unique_id
)
SELECT count(*) FILTER (WHERE n = 1) AS one_order, count(*) FILTER (WHERE n >= 2) AS repeat,
       100.0 * count(*) FILTER (WHERE n = 1) / nullif(count(*), 0) AS one_order_percent,
       100.0 * count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0) AS repeat_percent,
       CAST(max(n) AS BIGINT) AS max_orders
FROM b
