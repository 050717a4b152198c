WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
t AS (
    SELECT sensor_id, reading_time, reading_value,
        CAST(sum(CAST(reading_value AS DECIMAL(38,9))) OVER w AS DOUBLE) / count(reading_value) OVER w AS avg_temp,
        min(reading_value) OVER w AS min_temp, max(reading_value) OVER w AS max_temp
    FROM r WHERE reading_type = 'temperature'
    WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time, reading_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
ta AS (
    SELECT sensor_id, reading_time, reading_value AS current_temp, avg_temp, min_temp, max_temp,
        coalesce(reading_value > avg_temp + 10 OR reading_value < avg_temp - 10, false) AS is_anomaly,
        CASE WHEN reading_value > avg_temp + 10 THEN 'High temperature anomaly'
             WHEN reading_value < avg_temp - 10 THEN 'Low temperature anomaly' ELSE 'Normal' END AS anomaly_type
    FROM t WHERE avg_temp IS NOT NULL
)
SELECT * FROM ta WHERE is_anomaly
