WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
m AS (
    SELECT location_name, reading_type, date_trunc('hour', reading_time) AS hour, avg(reading_value) AS mean
    FROM r JOIN sensors USING (sensor_id) WHERE reading_type IS NOT NULL AND isfinite(reading_value) GROUP BY ALL
)
SELECT a.location_name, a.reading_type AS type_a, b.reading_type AS type_b, count(*) AS hours,
       CASE WHEN max(a.mean) - min(a.mean) >= 1e-6 AND max(b.mean) - min(b.mean) >= 1e-6 THEN corr(a.mean, b.mean) END AS correlation
FROM m a JOIN m b ON a.location_name IS NOT DISTINCT FROM b.location_name AND a.hour = b.hour AND a.reading_type < b.reading_type
GROUP BY ALL
