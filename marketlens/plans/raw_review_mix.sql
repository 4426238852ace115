SELECT review_score, count(*) AS count,
       100.0 * count(*) / (SELECT count(*) FROM mkt_reviews) AS percent
FROM mkt_reviews
WHERE review_score IS NOT NULL
GROUP BY review_score
