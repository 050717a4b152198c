WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT 'low_battery:' || reading_id AS alert_id, sensor_id, 'low_battery' AS alert_type, 'warning' AS severity,
    reading_time AS alert_time, CAST(NULL AS TIMESTAMP) AS resolved_time, false AS is_resolved,
    'Battery level below 20% (' || CAST(CAST(round(CAST(CAST(battery_level AS VARCHAR) AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || '%)' AS notes
FROM r WHERE battery_level < 20
