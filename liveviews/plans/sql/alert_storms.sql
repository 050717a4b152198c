WITH a AS (
    SELECT alert_id, sensor_id, alert_time,
        count(*) OVER (PARTITION BY sensor_id ORDER BY alert_time
                       RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW) AS alerts_in_span
    FROM alerts WHERE sensor_id IS NOT NULL AND alert_time IS NOT NULL
)
SELECT sensor_id, alert_id, alert_time, alerts_in_span FROM a WHERE alerts_in_span >= 3
