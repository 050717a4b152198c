SELECT max(CASE WHEN regexp_full_match(substr(event_id, 2), '[0-9]+') THEN TRY_CAST(substr(event_id, 2) AS BIGINT) END) AS max_event_number
FROM user_events
