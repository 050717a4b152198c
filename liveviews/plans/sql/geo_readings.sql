WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT r.reading_id, r.sensor_id, d.latitude, d.longitude, d.location_name, r.reading_type, r.reading_value, r.reading_unit, r.reading_time
FROM r JOIN sensors d ON d.sensor_id = r.sensor_id
