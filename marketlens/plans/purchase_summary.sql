-- uses warehouse
, p AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id,
           d.product_category_name_english AS category, i.price
    FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
    JOIN dim_products d ON d.product_id = i.product_id
    WHERE o.order_status = 'delivered'
)
SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, count(DISTINCT order_id) AS orders,
       count(DISTINCT category) AS categories
FROM p
