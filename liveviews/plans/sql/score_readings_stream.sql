WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT reading_id, r.sensor_id, reading_type, reading_time, CASE WHEN reading_type = 'temperature' THEN reading_value - baseline END AS score
FROM r LEFT JOIN sensor_baselines b ON b.sensor_id = r.sensor_id
