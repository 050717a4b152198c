WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
a AS (SELECT max(event_time) AS as_of FROM e)
SELECT user_id, count(*) AS event_count, max(event_time) AS last_event_time
FROM e, a WHERE user_id IS NOT NULL AND event_time > as_of - INTERVAL 5 MINUTE AND event_time <= as_of
GROUP BY user_id
