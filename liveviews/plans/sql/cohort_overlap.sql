WITH current AS (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
), reached AS (
    SELECT DISTINCT user_id, event_type FROM current
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), stages(place, stage) AS (
    VALUES (1, 'pageview'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout'), (5, 'purchase')
), pairs AS (
    SELECT a.stage AS cohort_a, b.stage AS cohort_b FROM stages a JOIN stages b ON a.place < b.place
), sizes AS (
    SELECT cohort_a, cohort_b,
        (SELECT count(*) FROM reached r WHERE r.event_type = cohort_a) AS n_a,
        (SELECT count(*) FROM reached r WHERE r.event_type = cohort_b) AS n_b,
        (SELECT count(*) FROM reached r JOIN reached q USING (user_id)
         WHERE r.event_type = cohort_a AND q.event_type = cohort_b) AS in_both
    FROM pairs
)
SELECT cohort_a, cohort_b, in_both, n_a + n_b - in_both AS in_either, n_a - in_both AS only_a, n_b - in_both AS only_b
FROM sizes
