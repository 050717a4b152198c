WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
u AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM e WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM u GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_after, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM u JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY ALL
