WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT CAST(e.event_time AS DATE) AS day, p.product_id, p.name, p.category, count(*) AS purchases,
       CAST(sum(CAST((CASE WHEN regexp_full_match(try(json_extract_string(e.event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(e.event_data, '$.total_amount')) AS DOUBLE) END) AS DECIMAL(38,9))) AS DOUBLE) AS revenue, CAST(sum((CASE WHEN regexp_full_match(try(json_extract_string(e.event_data, '$.item_count')), '-?[0-9]+') THEN TRY_CAST(try(json_extract_string(e.event_data, '$.item_count')) AS INTEGER) END)) AS BIGINT) AS items
FROM e JOIN products p ON p.product_id = e.product_id
WHERE e.event_type = 'purchase' GROUP BY 1, 2, 3, 4
