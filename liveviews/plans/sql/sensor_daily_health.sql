WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
a AS (SELECT sensor_id, CAST(alert_time AS DATE) AS day, count(*) AS alerts FROM alerts WHERE alert_time IS NOT NULL GROUP BY 1, 2),
d AS (SELECT sensor_id, CAST(reading_time AS DATE) AS day, count(*) AS readings,
        count(DISTINCT date_trunc('hour', reading_time)) AS hours_with_readings, min(battery_level) AS min_battery,
        sum(signal_strength) / count(signal_strength) AS avg_signal FROM r GROUP BY 1, 2)
SELECT d.*, coalesce(a.alerts, 0) AS alerts FROM d LEFT JOIN a ON a.sensor_id = d.sensor_id AND a.day = d.day
