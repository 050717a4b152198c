WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
o AS (SELECT user_id, event_time, event_type,
      CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
             OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
           THEN 1 ELSE 0 END AS new_session
      FROM e WHERE user_id IS NOT NULL),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM n GROUP BY user_id, sn
