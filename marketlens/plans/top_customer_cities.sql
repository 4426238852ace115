SELECT customer_city AS city, count(*) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM mkt_customers) AS percent
FROM mkt_customers
WHERE customer_city IS NOT NULL
GROUP BY customer_city
ORDER BY customers DESC, city
LIMIT 10
