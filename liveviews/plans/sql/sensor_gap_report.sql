WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
h AS (SELECT DISTINCT sensor_id, date_trunc('hour', reading_time) AS hour FROM r),
g AS (
    SELECT sensor_id, hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour) AS gap_end FROM h
)
SELECT *, date_diff('hour', gap_start, gap_end) AS gap_hours FROM g WHERE gap_end > gap_start
