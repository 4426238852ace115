SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
            THEN json_extract_string(payload, '$.event_type') END AS event_type,
       count(*) AS count
FROM click_messages GROUP BY 1
