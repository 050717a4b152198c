WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
z(country, zone) AS (VALUES
    ('Germany', 'Europe/Berlin'),
    ('France', 'Europe/Paris'),
    ('Spain', 'Europe/Madrid'),
    ('Poland', 'Europe/Warsaw'),
    ('Canada', 'America/Toronto'),
    ('Mexico', 'America/Mexico_City'),
    ('Brazil', 'America/Sao_Paulo'),
    ('India', 'Asia/Kolkata'),
    ('Japan', 'Asia/Tokyo'),
    ('Kenya', 'Africa/Nairobi')),
p AS (SELECT u.country, coalesce(z.zone, 'UTC') AS zone, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS amount,
        CAST((e.event_time AT TIME ZONE 'UTC') AT TIME ZONE coalesce(z.zone, 'UTC') AS DATE) AS local_day
      FROM e LEFT JOIN users u ON u.user_id = e.user_id LEFT JOIN z ON z.country = u.country WHERE e.event_type = 'purchase')
SELECT country, local_day,
       epoch((local_day + INTERVAL 1 DAY) AT TIME ZONE zone) / 3600 - epoch(CAST(local_day AS TIMESTAMP) AT TIME ZONE zone) / 3600 AS day_hours,
       count(*) AS purchases, sum(amount) AS revenue
FROM p GROUP BY country, zone, local_day
