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
),
tri AS (
    SELECT st.sensor_id, location_name, latitude, longitude, sensor_type, battery_level, signal_strength, reading_time,
        CASE WHEN battery_level < 20 THEN 'Immediate' WHEN battery_level < 40 THEN 'Soon' WHEN signal_strength < -90 THEN 'Soon'
             WHEN reading_time > installation_date + INTERVAL 365 DAY THEN 'Routine' ELSE 'Not needed' END AS maintenance_priority,
        CASE WHEN battery_level < 40 THEN 'Battery replacement' WHEN signal_strength < -90 THEN 'Signal check'
             WHEN reading_time > installation_date + INTERVAL 365 DAY THEN 'Annual inspection' END AS maintenance_type,
        m.last_maintenance
    FROM st LEFT JOIN (SELECT sensor_id, max(event_time) AS last_maintenance FROM maintenance_events GROUP BY sensor_id) m
      ON m.sensor_id = st.sensor_id
)
SELECT * FROM tri
