WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
b AS (
    SELECT DISTINCT session_id, product_id FROM e
    WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND product_id IS NOT NULL
),
n AS (SELECT product_id, count(*) AS sessions FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sessions_together
    FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, sessions_together, na.sessions AS sessions_a, nb.sessions AS sessions_b,
       sessions_together * (SELECT count(DISTINCT session_id) FROM b)::DOUBLE / (na.sessions * nb.sessions) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
