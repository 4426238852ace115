WITH e AS (
    SELECT kafka_partition, kafka_offset, kafka_timestamp,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM click_messages
)
SELECT kafka_partition, kafka_offset, CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
       json_extract_string(p, '$.event_id') AS event_id, json_extract_string(p, '$.event_type') AS event_type,
       json_extract_string(p, '$.customer_id') AS customer_id, json_extract_string(p, '$.product_id') AS product_id,
       json_extract_string(p, '$.timestamp') AS timestamp, json_extract_string(p, '$.session_id') AS session_id,
       json_extract_string(p, '$.device') AS device, json_extract_string(p, '$.page_url') AS page_url,
       json_extract_string(p, '$.referrer') AS referrer,
       TRY_CAST(json_extract(p, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract(p, '$.quantity') AS INTEGER) AS quantity,
       CASE WHEN regexp_full_match(json_extract_string(p, '$.timestamp'),
                                   '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(json_extract_string(p, '$.timestamp'), 'T', ' ') AS TIMESTAMP) END AS event_time
FROM e
