WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
a AS (SELECT max(reading_time) AS as_of FROM r)
SELECT d.sensor_id, d.location_name, d.status,
    (SELECT max(reading_time) FROM r WHERE r.sensor_id = d.sensor_id AND r.reading_time <= a.as_of) AS last_reading_time
FROM sensors d, a
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.sensor_id = d.sensor_id AND r.reading_time > a.as_of - INTERVAL 24 HOUR AND r.reading_time <= a.as_of)
