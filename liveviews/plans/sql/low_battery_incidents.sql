WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
m AS (
    SELECT sensor_id, reading_time, min(battery_level) AS battery FROM r
    WHERE battery_level IS NOT NULL AND NOT isnan(battery_level) GROUP BY ALL
),
n AS (
    SELECT *, battery < 20 AS low, lead(reading_time) OVER w AS following,
        row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, battery < 20 ORDER BY reading_time) AS run
    FROM m WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time)
)
SELECT sensor_id, min(reading_time) AS opened_at, arg_max_null(following, reading_time) AS resolved_at,
       count(*) AS low_moments, min(battery) AS lowest_battery
FROM n WHERE low GROUP BY sensor_id, run
