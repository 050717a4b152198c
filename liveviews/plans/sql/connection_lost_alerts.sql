WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
t AS (SELECT sensor_id, reading_time AS t, max(reading_id) AS reading_id,
        lead(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS back
      FROM r GROUP BY sensor_id, reading_time)
SELECT 'connection_lost:' || reading_id AS alert_id, sensor_id, 'connection_lost' AS alert_type, 'critical' AS severity,
       t + INTERVAL 24 HOUR AS alert_time, back AS resolved_time, back IS NOT NULL AS is_resolved,
       'No data received for over 24 hours' AS notes
FROM t WHERE t + INTERVAL 24 HOUR < (SELECT max(reading_time) FROM r) AND (back IS NULL OR back > t + INTERVAL 24 HOUR)
