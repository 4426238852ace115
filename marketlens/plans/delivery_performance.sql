-- uses warehouse
SELECT count(*) AS total_delivered,
       CAST(round(avg(delivery_time_days), 2) AS DECIMAL(14,2)) AS avg_delivery,
       CAST(round(quantile_cont(delivery_time_days, 0.5), 2) AS DECIMAL(14,2)) AS median_delivery,
       min(delivery_time_days) AS min_delivery, max(delivery_time_days) AS max_delivery,
       count(*) FILTER (WHERE delivery_delay_days > 0) AS late_deliveries,
       100.0 * count(*) FILTER (WHERE delivery_delay_days > 0) / nullif(count(*), 0) AS late_percent
FROM fact_orders
WHERE delivery_time_days IS NOT NULL
