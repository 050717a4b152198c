SELECT * FROM (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
