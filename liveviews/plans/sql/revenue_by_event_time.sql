WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
p AS (SELECT user_id, event_time AS s, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS amount FROM e WHERE event_type = 'purchase'),
x AS (SELECT time_bucket(INTERVAL 5 MINUTE, s) - k * INTERVAL 5 MINUTE AS window_start, * FROM p, range(12) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS unique_users,
       count(*) AS purchase_count, CAST(SUM(CAST(amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue
FROM x GROUP BY window_start
