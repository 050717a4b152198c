WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
a AS (SELECT user_id, count(*) AS event_count, count(DISTINCT session_id) AS session_count,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
        sum(CAST(CASE WHEN event_type = 'purchase' THEN (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) END AS DECIMAL(38,9))) AS spent,
        count(CASE WHEN event_type = 'purchase' THEN (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) END) AS paid, max(event_time) AS last_event_time
      FROM e GROUP BY user_id)
SELECT u.user_id, u.country, u.device_type, coalesce(a.event_count, 0) AS event_count,
       coalesce(a.session_count, 0) AS session_count, coalesce(a.purchase_count, 0) AS purchase_count,
       CAST(a.spent AS DOUBLE) AS total_spent, CASE WHEN a.paid > 0 THEN CAST(a.spent AS DOUBLE) / a.paid END AS avg_order_value,
       a.last_event_time
FROM users u LEFT JOIN a ON a.user_id = u.user_id
