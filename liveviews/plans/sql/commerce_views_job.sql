SELECT 'user_events_watermarked' AS view_name, count(*) AS row_count FROM (
WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT event_id, user_id, session_id, event_type, product_id, page_url, referrer_url, device_type, event_time, event_data,
       event_time - INTERVAL 2 MINUTE AS event_time_watermark FROM e
)
UNION ALL
SELECT 'pageview_metrics' AS view_name, count(*) AS row_count FROM (
WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT page_url, device_type, referrer_url, count(*) AS view_count, count(DISTINCT user_id) AS unique_visitors,
       count(DISTINCT session_id) AS session_count, min(event_time) AS first_view, max(event_time) AS last_view
FROM e WHERE event_type = 'pageview' GROUP BY page_url, device_type, referrer_url
)
UNION ALL
SELECT 'product_view_metrics' AS view_name, count(*) AS row_count FROM (
WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
)
SELECT p.product_id, p.name, p.category, p.price, count(*) AS view_count, count(DISTINCT e.user_id) AS unique_viewers,
       count(DISTINCT e.session_id) AS session_count
FROM e JOIN products p ON p.product_id = e.product_id
WHERE e.event_type = 'product_view' GROUP BY p.product_id, p.name, p.category, p.price
)
UNION ALL
SELECT 'funnel_analysis' AS view_name, count(*) AS row_count FROM (
WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
f AS (
    SELECT session_id, bool_or(event_type = 'pageview') AS a, bool_or(event_type = 'product_view') AS b,
           bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'checkout') AS d, bool_or(event_type = 'purchase') AS p
    FROM e GROUP BY session_id
),
n AS (
    SELECT count(*) AS total_sessions, CAST(sum(CASE WHEN a THEN 1 ELSE 0 END) AS BIGINT) AS pageview_count,
        CAST(sum(CASE WHEN b THEN 1 ELSE 0 END) AS BIGINT) AS product_view_count,
        CAST(sum(CASE WHEN c THEN 1 ELSE 0 END) AS BIGINT) AS add_to_cart_count,
        CAST(sum(CASE WHEN d THEN 1 ELSE 0 END) AS BIGINT) AS checkout_count,
        CAST(sum(CASE WHEN p THEN 1 ELSE 0 END) AS BIGINT) AS purchase_count
    FROM f
)
SELECT *, product_view_count / nullif(pageview_count, 0) AS pageview_to_product_view_rate,
    add_to_cart_count / nullif(product_view_count, 0) AS product_view_to_cart_rate,
    checkout_count / nullif(add_to_cart_count, 0) AS cart_to_checkout_rate,
    purchase_count / nullif(checkout_count, 0) AS checkout_to_purchase_rate,
    purchase_count / nullif(pageview_count, 0) AS overall_conversion_rate
FROM n
)
UNION ALL
SELECT 'revenue_tracker' AS view_name, count(*) AS row_count FROM (
WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
p AS (SELECT event_id, user_id, event_time - INTERVAL 2 MINUTE AS s, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.total_amount')), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(try(json_extract_string(event_data, '$.total_amount')) AS DOUBLE) END) AS amount, (CASE WHEN regexp_full_match(try(json_extract_string(event_data, '$.item_count')), '-?[0-9]+') THEN TRY_CAST(try(json_extract_string(event_data, '$.item_count')) AS INTEGER) END) AS items FROM e WHERE event_type = 'purchase'),
x AS (SELECT time_bucket(INTERVAL 5 MINUTE, s) - k * INTERVAL 5 MINUTE AS window_start, * FROM p, range(12) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS purchase_count,
       count(DISTINCT user_id) AS unique_customers, CAST(SUM(CAST(amount AS DECIMAL(38,9))) AS DOUBLE) AS total_revenue, CAST(sum(items) AS BIGINT) AS items_sold
FROM x GROUP BY window_start
)
UNION ALL
SELECT 'product_performance' AS view_name, count(*) AS row_count FROM (
WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
pp AS (
    SELECT p.product_id, p.name, p.category, p.price,
        coalesce(c.v, 0) AS view_count, coalesce(c.c, 0) AS cart_adds, coalesce(c.p, 0) AS purchases,
        CASE WHEN coalesce(c.v, 0) = 0 THEN 0.0 ELSE coalesce(c.c, 0) / coalesce(c.v, 0) END AS view_to_cart_ratio,
        CASE WHEN coalesce(c.c, 0) = 0 THEN 0.0 ELSE coalesce(c.p, 0) / coalesce(c.c, 0) END AS cart_to_purchase_ratio,
        coalesce(c.p, 0) * p.price AS estimated_revenue
    FROM products p LEFT JOIN (
        SELECT product_id, count(*) FILTER (WHERE event_type = 'product_view') AS v,
               count(*) FILTER (WHERE event_type = 'add_to_cart') AS c, count(*) FILTER (WHERE event_type = 'purchase') AS p
        FROM e GROUP BY product_id) c ON c.product_id = p.product_id
)
SELECT * FROM pp
)
UNION ALL
SELECT 'anomaly_detection' AS view_name, count(*) AS row_count FROM (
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
SELECT * FROM an
)
