WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
v AS (SELECT CAST(event_time AS DATE) AS day, page_url, count(*) AS views FROM e
      WHERE event_type = 'pageview' AND page_url IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, page_url, views FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, page_url) AS rank FROM v) WHERE rank <= 10
