WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
p AS (SELECT event_time, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS amount FROM e WHERE event_type = 'purchase'),
d AS (SELECT DISTINCT date_trunc('day', event_time) AS window_start FROM p),
g AS (SELECT window_start, window_start + k * INTERVAL 1 HOUR AS window_end FROM d, range(1, 25) t(k))
SELECT g.window_start, g.window_end, count(p.event_time) AS purchase_count, CAST(SUM(CAST(p.amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue
FROM g LEFT JOIN p ON p.event_time >= g.window_start AND p.event_time < g.window_end
GROUP BY 1, 2
