WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT session_id, count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       max(event_time) FILTER (WHERE event_type = 'add_to_cart') AS last_cart_time, count(DISTINCT user_id) AS user_count
FROM e WHERE session_id IS NOT NULL GROUP BY session_id
HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 AND NOT bool_or(event_type = 'purchase')
