SELECT customer_state AS state, count(*) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM mkt_customers) AS percent
FROM mkt_customers
WHERE customer_state IS NOT NULL
GROUP BY customer_state
ORDER BY customers DESC, state
LIMIT 10
