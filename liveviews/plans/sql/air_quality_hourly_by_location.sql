WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT d.location_name, date_trunc('hour', r.reading_time) AS hour, count(*) AS readings, count(DISTINCT r.sensor_id) AS sensors,
       CAST(SUM(CAST(r.reading_value AS DECIMAL(38,9))) AS DOUBLE) / COUNT(r.reading_value) AS avg_aqi, max(r.reading_value) AS max_aqi
FROM r JOIN sensors d ON d.sensor_id = r.sensor_id WHERE r.reading_type = 'air_quality' GROUP BY 1, 2
