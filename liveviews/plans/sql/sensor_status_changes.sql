WITH d AS (SELECT DISTINCT CAST(arrival_time AS DATE) AS day FROM sensor_readings),
latest AS (
    SELECT day, r.* FROM d JOIN sensor_readings r ON CAST(r.arrival_time AS DATE) <= day
    QUALIFY row_number() OVER (PARTITION BY day, reading_id ORDER BY arrival_time DESC) = 1
),
seen AS (
    SELECT * FROM latest WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, sensor_id ORDER BY reading_time DESC, reading_id DESC) = 1
),
v AS (SELECT day, sensor_id, {'sensor_type': sensor_type, 'location_name': location_name, 'latitude': latitude, 'longitude': longitude, 'reading_type': reading_type, 'reading_value': reading_value, 'reading_unit': reading_unit, 'battery_level': battery_level, 'signal_strength': signal_strength, 'reading_time': reading_time, 'status': status} AS s FROM seen JOIN sensors USING (sensor_id)),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM d),
pairs AS (
    SELECT n.day, n.sensor_id, o.s AS old, n.s AS new FROM v n JOIN steps USING (day) LEFT JOIN v o ON o.day = before AND o.sensor_id = n.sensor_id
    UNION ALL
    SELECT steps.day, o.sensor_id, o.s, NULL FROM steps JOIN v o ON o.day = before ANTI JOIN v n ON n.day = steps.day AND n.sensor_id = o.sensor_id
),
c AS (
    SELECT day, CASE WHEN old IS NULL THEN 'insert' ELSE 'update_after' END AS change, sensor_id, new AS s FROM pairs WHERE new IS NOT NULL AND old IS DISTINCT FROM new
    UNION ALL
    SELECT day, CASE WHEN new IS NULL THEN 'delete' ELSE 'update_before' END, sensor_id, old FROM pairs WHERE old IS NOT NULL AND old IS DISTINCT FROM new
)
SELECT day AS batch_date, change, sensor_id, s.sensor_type, s.location_name, s.latitude, s.longitude, s.reading_type, s.reading_value, s.reading_unit, s.battery_level, s.signal_strength, s.reading_time, s.status FROM c
