WITH t AS (
    SELECT 'mkt_customers' AS table_name, count(*) AS rows, 5 AS columns FROM mkt_customers
    UNION ALL SELECT 'mkt_sellers', count(*), 4 FROM mkt_sellers
    UNION ALL SELECT 'mkt_products', count(*), 9 FROM mkt_products
    UNION ALL SELECT 'category_translation', count(*), 2 FROM category_translation
    UNION ALL SELECT 'mkt_orders', count(*), 8 FROM mkt_orders
    UNION ALL SELECT 'mkt_order_items', count(*), 7 FROM mkt_order_items
    UNION ALL SELECT 'mkt_payments', count(*), 5 FROM mkt_payments
    UNION ALL SELECT 'mkt_reviews', count(*), 7 FROM mkt_reviews
    UNION ALL SELECT 'mkt_geolocation', count(*), 5 FROM mkt_geolocation
)
SELECT table_name, rows, CAST(columns AS INTEGER) AS columns FROM t
UNION ALL
SELECT 'total', sum(rows), CAST(sum(columns) AS INTEGER) FROM t WHERE table_name <> 'category_translation'
