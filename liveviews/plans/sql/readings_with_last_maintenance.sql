WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
m AS (SELECT * FROM maintenance_events WHERE event_time IS NOT NULL)
SELECT r.reading_id, r.sensor_id, r.reading_time, x.event_id AS maintenance_event_id, x.event_type AS maintenance_type,
       x.event_time AS maintenance_time
FROM r LEFT JOIN (
    SELECT r2.reading_id, m.event_id, m.event_type, m.event_time FROM r r2 JOIN m ON m.sensor_id = r2.sensor_id AND m.event_time <= r2.reading_time
    QUALIFY row_number() OVER (PARTITION BY r2.reading_id ORDER BY m.event_time DESC, m.event_id DESC) = 1
) x ON x.reading_id = r.reading_id
