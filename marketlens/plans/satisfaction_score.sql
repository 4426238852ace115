-- uses warehouse
SELECT count(*) FILTER (WHERE review_score >= 4) AS promoters,
       count(*) FILTER (WHERE review_score <= 2) AS detractors,
       count(*) AS total,
       100.0 * count(*) FILTER (WHERE review_score >= 4) / nullif(count(*), 0) AS promoter_percent,
       100.0 * count(*) FILTER (WHERE review_score <= 2) / nullif(count(*), 0) AS detractor_percent,
       100.0 * (count(*) FILTER (WHERE review_score >= 4) - count(*) FILTER (WHERE review_score <= 2))
           / nullif(count(*), 0) AS satisfaction
FROM fact_reviews
