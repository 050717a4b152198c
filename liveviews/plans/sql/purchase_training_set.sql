WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
s AS (SELECT user_id, session_id, min(event_time) AS session_start, bool_or(event_type IS NOT DISTINCT FROM 'purchase') AS purchased
      FROM e WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL),
h AS (SELECT user_id, session_id AS sid, event_time, coalesce(event_type = 'purchase', false) AS bought, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS amount FROM e)
SELECT s.user_id, s.session_id, s.session_start, count(h.user_id) AS events_before, count(DISTINCT h.sid) AS sessions_before,
       count(*) FILTER (h.bought) AS purchases_before, sum(h.amount) FILTER (h.bought) AS spent_before,
       (epoch_us(s.session_start) - epoch_us(max(h.event_time))) / 3600e6 AS hours_since_last_event, s.purchased
FROM s LEFT JOIN h ON h.user_id = s.user_id AND h.event_time < s.session_start
GROUP BY s.user_id, s.session_id, s.session_start, s.purchased
