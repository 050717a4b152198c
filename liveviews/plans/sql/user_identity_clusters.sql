WITH RECURSIVE e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
nodes AS (SELECT DISTINCT user_id FROM e WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT user_id, session_id FROM e WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
edges AS (
    SELECT a.user_id AS src, b.user_id AS dst FROM links a JOIN links b ON a.session_id = b.session_id
    UNION SELECT user_id, user_id FROM nodes
),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, x.dst FROM reach r JOIN edges x ON x.src = r.dst
),
label AS (SELECT src AS user_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM label
