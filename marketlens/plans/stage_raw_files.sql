SELECT 'mkt_customers' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (false)) AS rows_staged, count(*) FILTER (WHERE false) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (false) THEN 0 END), 0) AS BIGINT) AS bad_timestamps FROM mkt_customers
UNION ALL
SELECT 'mkt_sellers' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (false)) AS rows_staged, count(*) FILTER (WHERE false) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (false) THEN 0 END), 0) AS BIGINT) AS bad_timestamps FROM mkt_sellers
UNION ALL
SELECT 'mkt_products' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (false)) AS rows_staged, count(*) FILTER (WHERE false) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (false) THEN 0 END), 0) AS BIGINT) AS bad_timestamps FROM mkt_products
UNION ALL
SELECT 'category_translation' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (false)) AS rows_staged, count(*) FILTER (WHERE false) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (false) THEN 0 END), 0) AS BIGINT) AS bad_timestamps FROM category_translation
UNION ALL
SELECT 'mkt_orders' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (false)) AS rows_staged, count(*) FILTER (WHERE false) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (false) THEN CASE WHEN order_purchase_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END + CASE WHEN order_approved_at IS NOT NULL AND NOT coalesce(regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END + CASE WHEN order_delivered_carrier_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END + CASE WHEN order_delivered_customer_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END + CASE WHEN order_estimated_delivery_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END END), 0) AS BIGINT) AS bad_timestamps FROM mkt_orders
UNION ALL
SELECT 'mkt_order_items' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (order_item_id IS NULL OR price IS NULL OR freight_value IS NULL)) AS rows_staged, count(*) FILTER (WHERE order_item_id IS NULL OR price IS NULL OR freight_value IS NULL) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (order_item_id IS NULL OR price IS NULL OR freight_value IS NULL) THEN CASE WHEN shipping_limit_date IS NOT NULL AND NOT coalesce(regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END END), 0) AS BIGINT) AS bad_timestamps FROM mkt_order_items
UNION ALL
SELECT 'mkt_payments' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (payment_sequential IS NULL OR payment_installments IS NULL OR payment_value IS NULL)) AS rows_staged, count(*) FILTER (WHERE payment_sequential IS NULL OR payment_installments IS NULL OR payment_value IS NULL) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (payment_sequential IS NULL OR payment_installments IS NULL OR payment_value IS NULL) THEN 0 END), 0) AS BIGINT) AS bad_timestamps FROM mkt_payments
UNION ALL
SELECT 'mkt_reviews' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (review_score IS NULL)) AS rows_staged, count(*) FILTER (WHERE review_score IS NULL) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (review_score IS NULL) THEN CASE WHEN review_creation_date IS NOT NULL AND NOT coalesce(regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END + CASE WHEN review_answer_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 1 ELSE 0 END END), 0) AS BIGINT) AS bad_timestamps FROM mkt_reviews
UNION ALL
SELECT 'mkt_geolocation' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (false)) AS rows_staged, count(*) FILTER (WHERE false) AS rows_rejected, CAST(coalesce(sum(CASE WHEN NOT (false) THEN 0 END), 0) AS BIGINT) AS bad_timestamps FROM mkt_geolocation
