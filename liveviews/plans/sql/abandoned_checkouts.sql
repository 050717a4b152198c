WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
c AS (SELECT * FROM e WHERE event_type = 'checkout' AND session_id IS NOT NULL
      AND event_time + INTERVAL 30 MINUTE < (SELECT max(event_time) FROM e))
SELECT event_id AS checkout_event_id, session_id, user_id, event_time AS checkout_time,
       event_time + INTERVAL 30 MINUTE AS abandoned_at, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.cart_value')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.cart_value')) AS DOUBLE) END) AS cart_value
FROM c WHERE NOT EXISTS (
    SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.session_id = c.session_id
       AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE)
