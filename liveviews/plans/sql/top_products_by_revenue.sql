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
SELECT * FROM pp ORDER BY estimated_revenue DESC NULLS FIRST, product_id LIMIT 10
