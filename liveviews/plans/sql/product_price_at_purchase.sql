WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
ch AS (
    SELECT * FROM product_changes WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY changed_at DESC) = 1
),
versions AS (
    SELECT product_id, TIMESTAMP '1900-01-01 00:00:00' AS valid_from, -1 AS version_seq, price FROM products
    UNION ALL
    SELECT product_id, changed_at, change_seq, CASE WHEN op <> 'delete' THEN price END FROM ch
),
p AS (SELECT event_id, product_id, event_time FROM e WHERE event_type = 'purchase' AND product_id IS NOT NULL),
priced AS (
    SELECT p.event_id, p.product_id, p.event_time,
        (SELECT v.price FROM versions v WHERE v.product_id = p.product_id AND v.valid_from <= p.event_time
         ORDER BY v.valid_from DESC, v.version_seq DESC LIMIT 1) AS price_then
    FROM p
)
SELECT CAST(event_time AS DATE) AS day, product_id, count(*) AS purchases, count(price_then) AS priced_purchases,
       CAST(sum(CAST(price_then AS DECIMAL(38,9))) AS DOUBLE) AS revenue_at_purchase_price
FROM priced GROUP BY 1, 2
