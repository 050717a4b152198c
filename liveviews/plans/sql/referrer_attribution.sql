WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
s AS (
    SELECT session_id, arg_min_null(referrer_url, (event_time, event_id)) AS entry_referrer,
           bool_or(event_type = 'purchase') AS purchased,
           sum(CAST(CASE WHEN event_type = 'purchase' THEN (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) END AS DECIMAL(38,9))) AS revenue
    FROM e WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT entry_referrer, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions,
       CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) FILTER (WHERE purchased) / count(*) AS conversion_rate
FROM s GROUP BY entry_referrer
