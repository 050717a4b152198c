SELECT 'user_events' AS table_name, (SELECT count(*) FROM user_events) AS raw_rows, count(DISTINCT event_id) AS distinct_keys,
    (SELECT count(*) FROM user_events) - count(*) AS redelivered_rows, count(*) - count(DISTINCT event_id) AS superseded_versions,
    (SELECT count(*) FROM (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1) WHERE NOT (event_time IS NOT NULL)) AS quarantined,
    count(*) FILTER (WHERE event_time IS NOT NULL AND arrival_time > event_time + INTERVAL 10 MINUTE) AS late_rows,
    (SELECT count(*) FROM (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1)
       WHERE (event_time IS NOT NULL) AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS unknown_refs
FROM (SELECT DISTINCT * FROM user_events)
UNION ALL
SELECT 'sensor_readings' AS table_name, (SELECT count(*) FROM sensor_readings) AS raw_rows, count(DISTINCT reading_id) AS distinct_keys,
    (SELECT count(*) FROM sensor_readings) - count(*) AS redelivered_rows, count(*) - count(DISTINCT reading_id) AS superseded_versions,
    (SELECT count(*) FROM (SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1) WHERE NOT (reading_time IS NOT NULL AND sensor_id IS NOT NULL)) AS quarantined,
    count(*) FILTER (WHERE reading_time IS NOT NULL AND arrival_time > reading_time + INTERVAL 10 MINUTE) AS late_rows,
    (SELECT count(*) FROM (SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1)
       WHERE (reading_time IS NOT NULL AND sensor_id IS NOT NULL) AND sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)) AS unknown_refs
FROM (SELECT DISTINCT * FROM sensor_readings)
