-- uses warehouse
SELECT payment_type, count(*) AS transactions,
       CAST(round(100.0 * count(*) / (SELECT count(*) FROM fact_payments), 2) AS DECIMAL(10,2))
           AS percentage,
       CAST(round(avg(payment_installments), 2) AS DECIMAL(14,2)) AS avg_installments,
       CAST(round(sum(payment_value) / count(*), 2) AS DECIMAL(14,2)) AS avg_payment_value
FROM fact_payments
GROUP BY payment_type
