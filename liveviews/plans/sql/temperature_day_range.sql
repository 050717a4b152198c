WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
t AS (SELECT reading_id, sensor_id, reading_time, reading_value,
        min(reading_value) OVER w AS lowest_before, max(reading_value) OVER w AS highest_before
      FROM r WHERE reading_type = 'temperature'
      WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT *, coalesce(reading_value < lowest_before OR reading_value > highest_before, false) AS is_record FROM t
