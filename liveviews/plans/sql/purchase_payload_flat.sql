WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT event_id, user_id, session_id, product_id, event_time,
    CASE WHEN json_type(try(json_extract(event_data, '$.order_id'))) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try(json_extract_string(event_data, '$.order_id')) END AS order_id,
    (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS total_amount, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.item_count')), '-?[0-9]+') THEN TRY_CAST(try(json_extract_string(event_data, '$.item_count')) AS INTEGER) END) AS item_count,
    CASE WHEN json_type(try(json_extract(event_data, '$.payment_method'))) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try(json_extract_string(event_data, '$.payment_method')) END AS payment_method
FROM e WHERE event_type = 'purchase'
