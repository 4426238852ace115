SELECT seller_state AS state, count(*) AS sellers,
       100.0 * count(*) / (SELECT count(*) FROM mkt_sellers) AS percent
FROM mkt_sellers
WHERE seller_state IS NOT NULL
GROUP BY seller_state
ORDER BY sellers DESC, state
LIMIT 10
