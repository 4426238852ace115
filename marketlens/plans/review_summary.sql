SELECT CAST(avg(review_score) AS DOUBLE) AS avg_score,
       count(review_comment_message) AS with_message,
       100.0 * count(review_comment_message) / nullif(count(*), 0) AS message_percent
FROM mkt_reviews
