WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
h AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'pageview') AS pageview_sessions,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS product_view_sessions,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_sessions,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_sessions
    FROM e GROUP BY 1
)
SELECT *, purchase_sessions / nullif(pageview_sessions, 0) AS overall_conversion_rate,
       purchase_sessions / nullif(product_view_sessions, 0) AS product_to_purchase_rate FROM h
