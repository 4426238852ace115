WITH
orders_raw AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p_ts,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d_ts,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e_ts
    FROM mkt_orders
),
dim_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id,
                 customer_zip_code_prefix, customer_city, customer_state) AS rn
          FROM mkt_customers WHERE customer_id IS NOT NULL)
    WHERE rn = 1
),
dim_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
    FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix,
                 seller_city, seller_state) AS rn
          FROM mkt_sellers WHERE seller_id IS NOT NULL)
    WHERE rn = 1
),
translation AS (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM category_translation GROUP BY product_category_name
),
dim_products AS (
    SELECT p.product_id, p.cat AS product_category_name,
           coalesce(t.english, 'unknown') AS product_category_name_english
    FROM (SELECT product_id, coalesce(min(product_category_name), 'unknown') AS cat
          FROM (SELECT DISTINCT ON (product_id) * FROM mkt_products
                WHERE product_id IS NOT NULL ORDER BY product_id, product_category_name)
          GROUP BY product_id) p
    LEFT JOIN translation t ON t.product_category_name = p.cat
),
dim_date AS (
    SELECT DISTINCT CAST(strftime(CAST(p_ts AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
           CAST(p_ts AS DATE) AS date,
           CAST(year(p_ts) AS INTEGER) AS year, CAST(month(p_ts) AS INTEGER) AS month,
           rpad(monthname(p_ts), 9, ' ') AS month_name
    FROM orders_raw WHERE p_ts IS NOT NULL
),
fact_orders AS (
    SELECT DISTINCT ON (o.order_id) o.order_id, o.customer_id, o.order_status,
           o.p_ts AS order_purchase_timestamp,
           CAST(strftime(CAST(o.p_ts AS DATE), '%Y%m%d') AS INTEGER) AS purchase_date_key,
           CAST(trunc(date_diff('microsecond', o.p_ts, o.d_ts) / 86400000000.0) AS INTEGER)
               AS delivery_time_days,
           CAST(trunc(date_diff('microsecond', o.e_ts, o.d_ts) / 86400000000.0) AS INTEGER)
               AS delivery_delay_days
    FROM orders_raw o
    WHERE o.customer_id IN (SELECT customer_id FROM dim_customers)
    ORDER BY o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp
),
fact_order_items AS (
    SELECT DISTINCT ON (i.order_id, i.order_item_id) i.order_id, i.order_item_id,
           i.product_id, i.seller_id, i.price, i.freight_value
    FROM mkt_order_items i
    WHERE i.order_item_id IS NOT NULL AND i.price IS NOT NULL AND i.freight_value IS NOT NULL
      AND i.order_id IN (SELECT order_id FROM fact_orders)
      AND i.product_id IN (SELECT product_id FROM dim_products)
      AND i.seller_id IN (SELECT seller_id FROM dim_sellers)
    ORDER BY i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price
),
fact_payments AS (
    SELECT DISTINCT ON (order_id, payment_sequential) order_id, payment_sequential, payment_type,
           payment_installments, payment_value
    FROM mkt_payments
    WHERE payment_sequential IS NOT NULL AND payment_installments IS NOT NULL
      AND payment_value IS NOT NULL AND order_id IN (SELECT order_id FROM fact_orders)
    ORDER BY order_id, payment_sequential, payment_type, payment_installments, payment_value
),
fact_reviews AS (
    SELECT DISTINCT ON (review_id) review_id, order_id, review_score
    FROM mkt_reviews
    WHERE review_score IS NOT NULL AND order_id IN (SELECT order_id FROM fact_orders)
    ORDER BY review_id, order_id, review_score NULLS FIRST,
             review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
             review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST
)
