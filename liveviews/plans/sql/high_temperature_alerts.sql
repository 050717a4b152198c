WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT 'high_temperature:' || r.reading_id AS alert_id, r.sensor_id, 'high_temperature' AS alert_type, 'warning' AS severity,
    r.reading_time AS alert_time, CAST(NULL AS TIMESTAMP) AS resolved_time, false AS is_resolved,
    'Temperature spike detected: ' || CAST(CAST(round(CAST(CAST(r.reading_value AS VARCHAR) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || '°C' AS notes
FROM r JOIN sensor_baselines b ON b.sensor_id = r.sensor_id
WHERE r.reading_type = 'temperature' AND r.reading_value > b.baseline + 8
