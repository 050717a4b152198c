WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
v AS (SELECT *, epoch_us(reading_time) AS us FROM r WHERE reading_value IS NOT NULL),
p AS (
    SELECT *, max({'t': us, 'id': reading_id, 'v': reading_value}) OVER (
        PARTITION BY sensor_id, reading_type, reading_unit ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS before FROM v
)
SELECT reading_id, sensor_id, reading_type, reading_time, reading_value, before.v AS previous_value,
       (reading_value - before.v) / ((us - before.t) / 3.6e9) AS change_per_hour
FROM p
