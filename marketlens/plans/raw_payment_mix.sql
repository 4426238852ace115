SELECT payment_type, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM mkt_payments WHERE payment_type IS NOT NULL)
           AS percent,
       CAST(avg(payment_value) AS DOUBLE) AS avg_value
FROM mkt_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
