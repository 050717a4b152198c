WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
h AS (SELECT sensor_id, location_name, reading_type, reading_unit, date_trunc('hour', reading_time) AS hour, avg(reading_value) AS v
      FROM r JOIN sensors USING (sensor_id)
      WHERE isfinite(reading_value) AND reading_type IS NOT NULL AND location_name IS NOT NULL GROUP BY ALL),
p AS (SELECT a.sensor_id, a.reading_type, a.reading_unit, a.hour, a.v, avg(b.v) AS peers
      FROM h a JOIN h b ON b.location_name = a.location_name AND b.reading_type = a.reading_type AND b.hour = a.hour
           AND b.reading_unit IS NOT DISTINCT FROM a.reading_unit AND b.sensor_id <> a.sensor_id
      GROUP BY ALL)
SELECT sensor_id, reading_type, reading_unit, CAST(hour AS DATE) AS day, count(*) AS hours, avg(v) AS sensor_mean, avg(peers) AS peers_mean
FROM p GROUP BY ALL
