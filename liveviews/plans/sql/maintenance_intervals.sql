SELECT m.sensor_id, count(*) AS visits, min(event_time) AS first_visit, max(event_time) AS last_visit,
    CASE WHEN count(*) > 1 THEN (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 86400e6 / (count(*) - 1) END AS mean_days_between
FROM maintenance_events m WHERE event_time IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sensors) GROUP BY m.sensor_id
