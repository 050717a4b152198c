WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
h AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS purchases, sum((CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END)) AS revenue
      FROM e WHERE event_type = 'purchase' GROUP BY 1)
SELECT h.hour, h.purchases, h.revenue, coalesce(b.purchases, 0) AS last_week_purchases, b.revenue AS last_week_revenue,
       CASE WHEN b.revenue <> 0 THEN h.revenue / b.revenue END AS revenue_ratio
FROM h LEFT JOIN h b ON b.hour = h.hour - INTERVAL 7 DAY
