WITH e AS (
    SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM click_messages
), f AS (
    SELECT json_extract_string(p, '$.event_type') AS event_type,
           json_extract_string(p, '$.customer_id') AS customer_id,
           json_extract_string(p, '$.product_id') AS product_id,
           json_extract_string(p, '$.timestamp') AS t
    FROM e
), t AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM f
), w AS (
    SELECT make_timestamp(CAST(floor(epoch_us(ts) / 30000000) AS BIGINT) * 30000000) AS window_start,
           event_type, customer_id, product_id
    FROM t WHERE ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, event_type,
       count(*) AS event_count, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products
FROM w GROUP BY window_start, event_type
