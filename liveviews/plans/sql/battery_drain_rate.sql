WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS battery_readings,
    CASE WHEN min(reading_time) <> max(reading_time) THEN regr_slope(battery_level, epoch_us(reading_time) / 86400e6) END AS slope_per_day,
    min(reading_time) AS first_reading_time, max(reading_time) AS last_reading_time
FROM r WHERE battery_level IS NOT NULL GROUP BY sensor_id
