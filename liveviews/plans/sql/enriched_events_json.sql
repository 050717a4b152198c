WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT event_id, e.user_id, session_id, event_type, e.product_id, event_time, event_data, country, city, p.name AS product_name, p.category
FROM e LEFT JOIN users u ON u.user_id = e.user_id LEFT JOIN products p ON p.product_id = e.product_id
