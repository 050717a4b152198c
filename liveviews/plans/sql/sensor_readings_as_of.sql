WITH cut AS (
    SELECT make_timestamp(CAST(floor((epoch_us(min(arrival_time)) + epoch_us(max(arrival_time))) / 2 / 1e6) AS BIGINT) * 1000000) AS cutoff
    FROM sensor_readings
)
SELECT * FROM sensor_readings WHERE arrival_time <= (SELECT cutoff FROM cut)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
