SELECT CAST(reading_time AS DATE) AS day, count(*) AS rows,
    count(*) FILTER (WHERE arrival_time - reading_time > INTERVAL 10 MINUTE) AS late_rows,
    count(*) FILTER (WHERE arrival_time < reading_time) AS early_rows,
    max(epoch_us(arrival_time) - epoch_us(reading_time)) / 1e6 AS max_lateness_seconds
FROM sensor_readings WHERE reading_time IS NOT NULL GROUP BY 1
