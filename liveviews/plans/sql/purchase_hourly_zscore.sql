WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
h AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS c FROM e WHERE event_type = 'purchase' GROUP BY 1),
f AS (SELECT min(hour) AS first_hour FROM h),
b AS (SELECT h.hour, h.c, sum(p.c) AS s, sum(p.c * p.c) AS ss FROM h LEFT JOIN h p
      ON p.hour >= h.hour - INTERVAL 24 HOUR AND p.hour < h.hour GROUP BY h.hour, h.c),
z AS (SELECT b.hour, b.c AS event_count,
        CASE WHEN b.hour - INTERVAL 24 HOUR >= f.first_hour THEN coalesce(s, 0) / 24.0 END AS baseline_mean,
        CASE WHEN b.hour - INTERVAL 24 HOUR >= f.first_hour THEN sqrt((24.0 * coalesce(ss, 0) - coalesce(s, 0) * coalesce(s, 0)) / (24.0 * 23.0)) END AS baseline_stddev
      FROM b, f)
SELECT *, CASE WHEN baseline_stddev <> 0 THEN (event_count - baseline_mean) / baseline_stddev END AS zscore FROM z
