SELECT count(*) AS total_events FROM click_messages
