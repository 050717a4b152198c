WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT 'pageview' AS reached, 'product_view' AS not_reached, count(*) AS sessions FROM (
    SELECT session_id FROM e WHERE event_type = 'pageview' AND session_id IS NOT NULL
    EXCEPT SELECT session_id FROM e WHERE event_type = 'product_view' AND session_id IS NOT NULL)
UNION ALL
SELECT 'product_view' AS reached, 'add_to_cart' AS not_reached, count(*) AS sessions FROM (
    SELECT session_id FROM e WHERE event_type = 'product_view' AND session_id IS NOT NULL
    EXCEPT SELECT session_id FROM e WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL)
UNION ALL
SELECT 'add_to_cart' AS reached, 'checkout' AS not_reached, count(*) AS sessions FROM (
    SELECT session_id FROM e WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL
    EXCEPT SELECT session_id FROM e WHERE event_type = 'checkout' AND session_id IS NOT NULL)
UNION ALL
SELECT 'checkout' AS reached, 'purchase' AS not_reached, count(*) AS sessions FROM (
    SELECT session_id FROM e WHERE event_type = 'checkout' AND session_id IS NOT NULL
    EXCEPT SELECT session_id FROM e WHERE event_type = 'purchase' AND session_id IS NOT NULL)
