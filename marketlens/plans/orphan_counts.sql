SELECT CAST(0 AS BIGINT) AS orders_null_customer_key, CAST(0 AS BIGINT) AS items_null_product_key,
       (SELECT count(DISTINCT order_id) FROM mkt_orders
         WHERE customer_id NOT IN (SELECT customer_id FROM mkt_customers WHERE customer_id IS NOT NULL)
            OR customer_id IS NULL) AS orders_unknown_customer,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM mkt_order_items
         WHERE product_id NOT IN (SELECT product_id FROM mkt_products WHERE product_id IS NOT NULL)
            OR product_id IS NULL)) AS items_unknown_product,
       false AS warning
