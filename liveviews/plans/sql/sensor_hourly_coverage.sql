WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
b AS (SELECT min(date_trunc('hour', reading_time)) AS lo, max(date_trunc('hour', reading_time)) AS hi FROM r),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
c AS (SELECT sensor_id, date_trunc('hour', reading_time) AS hour, count(*) AS n FROM r GROUP BY 1, 2)
SELECT d.sensor_id, h.hour, coalesce(c.n, 0) AS reading_count
FROM sensors d CROSS JOIN h LEFT JOIN c ON c.sensor_id = d.sensor_id AND c.hour = h.hour
