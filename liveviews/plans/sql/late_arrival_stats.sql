SELECT CAST(event_time AS DATE) AS day, count(*) AS rows,
    count(*) FILTER (WHERE arrival_time - event_time > INTERVAL 10 MINUTE) AS late_rows,
    count(*) FILTER (WHERE arrival_time < event_time) AS early_rows,
    max(epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS max_lateness_seconds
FROM user_events WHERE event_time IS NOT NULL GROUP BY 1
