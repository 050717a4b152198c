WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT CAST(event_time AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    CAST(sum(CAST(CASE WHEN event_type = 'purchase' THEN (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) END AS DECIMAL(38,9))) AS DOUBLE) AS revenue,
    count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase')
      / nullif(count(DISTINCT session_id) FILTER (WHERE event_type = 'pageview'), 0) AS conversion_rate
FROM e GROUP BY 1
