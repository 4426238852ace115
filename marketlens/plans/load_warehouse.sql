-- uses warehouse
, counts AS (
    SELECT 'dim_customers' AS table_name, count(*) AS records FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_geolocation', count(DISTINCT geolocation_zip_code_prefix) FROM mkt_geolocation
    UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
    UNION ALL SELECT 'fact_payments', count(*) FROM fact_payments
    UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
)
SELECT table_name, records FROM counts
UNION ALL SELECT 'total', sum(records) FROM counts
