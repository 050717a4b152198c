WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT c.session_id, c.event_id AS checkout_event_id, p.event_id AS purchase_event_id, c.event_time AS checkout_time,
       p.event_time AS purchase_time, (epoch_us(p.event_time) - epoch_us(c.event_time)) / 1e6 AS seconds_to_purchase
FROM e c JOIN e p ON p.session_id = c.session_id
WHERE c.event_type = 'checkout' AND p.event_type = 'purchase'
  AND p.event_time >= c.event_time AND p.event_time <= c.event_time + INTERVAL 30 MINUTE
