SELECT technician_id, CAST(date_trunc('week', event_time) AS TIMESTAMP) AS week_start, count(*) AS jobs,
    count(DISTINCT sensor_id) AS sensors, count(*) FILTER (WHERE event_type = 'battery_replacement') AS battery_jobs
FROM maintenance_events WHERE technician_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
