SELECT 'order_id' AS column_name, count(order_id) AS count, count(DISTINCT order_id) AS "distinct",
       (SELECT order_id FROM mkt_order_items WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1) AS top,
       (SELECT count(*) FROM mkt_order_items WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
       CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(NULL AS DOUBLE) AS max
FROM mkt_order_items
UNION ALL
SELECT 'product_id' AS column_name, count(product_id) AS count, count(DISTINCT product_id) AS "distinct",
       (SELECT product_id FROM mkt_order_items WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1) AS top,
       (SELECT count(*) FROM mkt_order_items WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
       CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(NULL AS DOUBLE) AS max
FROM mkt_order_items
UNION ALL
SELECT 'seller_id' AS column_name, count(seller_id) AS count, count(DISTINCT seller_id) AS "distinct",
       (SELECT seller_id FROM mkt_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1) AS top,
       (SELECT count(*) FROM mkt_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
       CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(NULL AS DOUBLE) AS max
FROM mkt_order_items
UNION ALL
SELECT 'shipping_limit_date' AS column_name, count(shipping_limit_date) AS count, count(DISTINCT shipping_limit_date) AS "distinct",
       (SELECT shipping_limit_date FROM mkt_order_items WHERE shipping_limit_date IS NOT NULL GROUP BY shipping_limit_date ORDER BY count(*) DESC, shipping_limit_date LIMIT 1) AS top,
       (SELECT count(*) FROM mkt_order_items WHERE shipping_limit_date IS NOT NULL GROUP BY shipping_limit_date ORDER BY count(*) DESC, shipping_limit_date LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
       CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(NULL AS DOUBLE) AS max
FROM mkt_order_items
UNION ALL
SELECT 'order_item_id', count(order_item_id), NULL, NULL, NULL, avg(CAST(order_item_id AS DOUBLE)), stddev_samp(CAST(order_item_id AS DOUBLE)), min(CAST(order_item_id AS DOUBLE)),
       quantile_cont(CAST(order_item_id AS DOUBLE), 0.25), quantile_cont(CAST(order_item_id AS DOUBLE), 0.5), quantile_cont(CAST(order_item_id AS DOUBLE), 0.75), max(CAST(order_item_id AS DOUBLE))
FROM mkt_order_items
UNION ALL
SELECT 'price', count(price), NULL, NULL, NULL, avg(CAST(price AS DOUBLE)), stddev_samp(CAST(price AS DOUBLE)), min(CAST(price AS DOUBLE)),
       quantile_cont(CAST(price AS DOUBLE), 0.25), quantile_cont(CAST(price AS DOUBLE), 0.5), quantile_cont(CAST(price AS DOUBLE), 0.75), max(CAST(price AS DOUBLE))
FROM mkt_order_items
UNION ALL
SELECT 'freight_value', count(freight_value), NULL, NULL, NULL, avg(CAST(freight_value AS DOUBLE)), stddev_samp(CAST(freight_value AS DOUBLE)), min(CAST(freight_value AS DOUBLE)),
       quantile_cont(CAST(freight_value AS DOUBLE), 0.25), quantile_cont(CAST(freight_value AS DOUBLE), 0.5), quantile_cont(CAST(freight_value AS DOUBLE), 0.75), max(CAST(freight_value AS DOUBLE))
FROM mkt_order_items
