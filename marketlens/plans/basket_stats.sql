-- uses warehouse
, s AS (
    SELECT i.order_id, count(*) AS size
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered' GROUP BY i.order_id
)
SELECT count(*) AS orders, CAST(avg(size) AS DOUBLE) AS mean_size,
       CAST(quantile_cont(size, 0.5) AS DOUBLE) AS median_size, CAST(max(size) AS BIGINT) AS max_size,
       count(*) FILTER (WHERE size > 1) AS multi_line_orders,
       100.0 * count(*) FILTER (WHERE size > 1) / nullif(count(*), 0) AS multi_line_percent
FROM s
