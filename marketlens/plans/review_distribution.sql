-- uses warehouse
SELECT review_score, count(*) AS count,
       CAST(round(100.0 * count(*) / (SELECT count(*) FROM fact_reviews), 2) AS DECIMAL(10,2))
           AS percentage
FROM fact_reviews
GROUP BY review_score
