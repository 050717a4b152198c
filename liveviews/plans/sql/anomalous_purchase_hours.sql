WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
h AS (
    SELECT date_trunc('hour', event_time) AS hour, count(*) AS event_count FROM e WHERE event_type = 'purchase' GROUP BY 1
),
st AS (
    SELECT hour, event_count,
        avg(event_count) OVER w AS avg_count, max(event_count) OVER w AS max_count, min(event_count) OVER w AS min_count
    FROM h WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
an AS (
    SELECT hour, event_count, avg_count, max_count, min_count,
        (event_count - avg_count) / greatest(1, (max_count - min_count) // 2) AS deviation_score,
        coalesce(event_count > 3 * avg_count OR 3 * event_count < avg_count, false) AS is_anomaly
    FROM st
)
SELECT * FROM an WHERE is_anomaly
