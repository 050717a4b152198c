WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
b AS (SELECT session_id, max(event_time) AS last_purchase FROM e WHERE event_type = 'purchase' GROUP BY session_id),
q AS (
    SELECT product_id, event_type, coalesce(CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.quantity')), '-?[0-9]+')
        THEN TRY_CAST(try(json_extract_string(event_data, '$.quantity')) AS BIGINT) END, 0) AS quantity
    FROM e JOIN b ON e.session_id = b.session_id AND event_time <= last_purchase
    WHERE event_type IN ('add_to_cart', 'remove_from_cart')
),
s AS (SELECT product_id, CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN quantity ELSE -quantity END) AS BIGINT) AS units FROM q GROUP BY product_id),
d AS (SELECT date_diff('day', min(event_time)::DATE, max(event_time)::DATE) + 1 AS days FROM e),
o AS (
    SELECT p.product_id, inventory_count, coalesce(units, 0) AS units_sold, coalesce(coalesce(units, 0) / (SELECT days FROM d), 0) AS units_per_day
    FROM products p LEFT JOIN s ON s.product_id = p.product_id
)
SELECT *, CASE WHEN units_per_day > 0 THEN inventory_count / units_per_day END AS days_left FROM o
