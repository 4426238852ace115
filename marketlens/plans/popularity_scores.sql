-- uses warehouse
, c AS (
    SELECT i.product_id, count(*) AS lines
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered' GROUP BY i.product_id
    ORDER BY lines DESC, i.product_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id,
       lines, CAST(lines AS DOUBLE) / max(lines) OVER () AS score
FROM c
