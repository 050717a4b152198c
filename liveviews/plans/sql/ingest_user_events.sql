SELECT * FROM (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
) WHERE event_time IS NOT NULL
