WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT sensor_id, date_trunc('hour', reading_time) AS hour, CAST(SUM(CAST(reading_value AS DECIMAL(38,9))) AS DOUBLE) / COUNT(reading_value) AS avg_temp,
       min(reading_value) AS min_temp, max(reading_value) AS max_temp, count(*) AS reading_count
FROM r WHERE reading_type = 'temperature' GROUP BY 1, 2
