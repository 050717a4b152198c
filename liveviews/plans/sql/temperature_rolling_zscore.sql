WITH r AS (
    SELECT * FROM (
        SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrival_time DESC) = 1
    ) WHERE reading_time IS NOT NULL AND sensor_id IS NOT NULL
),
t AS (SELECT reading_id, sensor_id, reading_time, reading_value,
        count(reading_value) OVER w AS baseline_count,
        sum(CAST(reading_value AS DECIMAL(14,4))) OVER w AS s1,
        sum(CAST(reading_value AS DECIMAL(14,4)) * CAST(reading_value AS DECIMAL(14,4))) OVER w AS s2
      FROM r WHERE reading_type = 'temperature'
      WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT reading_id, sensor_id, reading_time, reading_value, baseline_count, baseline_mean, baseline_stddev,
    CASE WHEN baseline_stddev <> 0 THEN (reading_value - baseline_mean) / baseline_stddev END AS zscore
FROM (SELECT *, CAST(s1 AS DOUBLE) / baseline_count AS baseline_mean,
        CASE WHEN baseline_count > 1 THEN sqrt(CAST(
            CAST(s2 AS DECIMAL(24,8)) * baseline_count::INTEGER - CAST(s1 AS DECIMAL(18,4)) * CAST(s1 AS DECIMAL(18,4))
            AS DOUBLE) / (baseline_count * (baseline_count - 1))) END AS baseline_stddev
      FROM t)
