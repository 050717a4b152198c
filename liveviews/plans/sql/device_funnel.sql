WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
f AS (SELECT device_type, session_id, bool_or(event_type = 'pageview') AS a, bool_or(event_type = 'product_view') AS b,
        bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'checkout') AS d, bool_or(event_type = 'purchase') AS p
      FROM e GROUP BY device_type, session_id)
SELECT device_type, count(*) AS sessions, count(*) FILTER (WHERE a) AS pageview_sessions,
    count(*) FILTER (WHERE b) AS product_view_sessions, count(*) FILTER (WHERE c) AS cart_sessions,
    count(*) FILTER (WHERE d) AS checkout_sessions, count(*) FILTER (WHERE p) AS purchase_sessions,
    count(*) FILTER (WHERE p) / nullif(count(*) FILTER (WHERE a), 0) AS overall_conversion_rate
FROM f GROUP BY device_type
