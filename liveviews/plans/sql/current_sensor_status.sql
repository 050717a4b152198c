WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
st AS (
    SELECT l.sensor_id, d.sensor_type, d.location_name, d.latitude, d.longitude, l.reading_type, l.reading_value,
           l.reading_unit, l.battery_level, l.signal_strength, l.reading_time, d.status, d.installation_date
    FROM (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY reading_time DESC, reading_id DESC) = 1) l
    JOIN sensors d ON d.sensor_id = l.sensor_id
)
SELECT sensor_id, sensor_type, location_name, latitude, longitude, reading_type, reading_value, reading_unit,
       battery_level, signal_strength, reading_time, status FROM st
