WITH v AS (
    SELECT *, lead(arrival_time) OVER (PARTITION BY event_id ORDER BY arrival_time) AS replaced_at FROM (
        SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id, arrival_time) = 1)
),
x AS (SELECT user_id, arrival_time, replaced_at, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS amount,
        time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE AS window_start
      FROM v, range(12) t(k) WHERE event_type = 'purchase' AND event_time IS NOT NULL),
w AS (SELECT *, window_start + INTERVAL 1 HOUR AS window_end, window_start + INTERVAL 62 MINUTE AS closed_at FROM x)
SELECT window_start, window_end, closed_at, count(DISTINCT user_id) AS unique_users, count(*) AS purchase_count, sum(amount) AS revenue
FROM w WHERE arrival_time <= closed_at AND (replaced_at IS NULL OR replaced_at > closed_at)
  AND closed_at < (SELECT max(arrival_time) FROM user_events)
GROUP BY ALL
