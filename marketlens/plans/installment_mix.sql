SELECT payment_installments, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM mkt_payments) AS percent
FROM mkt_payments
WHERE payment_installments IS NOT NULL
GROUP BY payment_installments
ORDER BY payment_installments
LIMIT 10
