WITH e AS (
    SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM click_messages
), f AS (
    SELECT json_extract_string(p, '$.event_type') AS event_type,
           json_extract_string(p, '$.device') AS device,
           json_extract_string(p, '$.referrer') AS referrer
    FROM e
)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS events FROM f
UNION ALL SELECT 'event_type', event_type, count(*) FROM f GROUP BY event_type
UNION ALL SELECT 'device', device, count(*) FROM f GROUP BY device
UNION ALL SELECT 'referrer', referrer, count(*) FROM f GROUP BY referrer
