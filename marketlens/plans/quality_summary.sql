WITH o AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered
    FROM mkt_orders
)
SELECT count(*) FILTER (WHERE approved IS NULL) AS missing_approved,
       count(*) FILTER (WHERE delivered IS NULL) AS missing_delivered,
       (SELECT count(*) FROM mkt_products WHERE product_category_name IS NULL) AS missing_category,
       count(*) - (SELECT count(*) FROM mkt_reviews) AS reviews_gap,
       (SELECT count(DISTINCT order_id) FROM mkt_orders WHERE order_id IS NOT NULL
          AND order_id NOT IN (SELECT order_id FROM mkt_reviews WHERE order_id IS NOT NULL))
           AS orders_without_review
FROM o
