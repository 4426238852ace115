-- uses warehouse
, purchases AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id,
           d.product_category_name_english AS category, i.price, o.order_purchase_timestamp
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    JOIN dim_products d ON d.product_id = i.product_id
    WHERE o.order_status = 'delivered'
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, order_id, order_item_id) AS rn,
           count(*) OVER () AS n
    FROM purchases
)
SELECT order_id, order_item_id, customer_id, product_id, category, price, order_purchase_timestamp,
       CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM ranked
