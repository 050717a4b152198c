WITH e AS (
    SELECT * FROM (
        SELECT * FROM user_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time DESC) = 1
    ) WHERE event_time IS NOT NULL
),
v AS (
    SELECT session_id, event_time, event_id, page_url, lag(page_url) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS before
    FROM e WHERE session_id IS NOT NULL AND page_url IS NOT NULL
),
t AS (
    SELECT session_id, event_time, event_id,
        coalesce(list_filter(string_split(regexp_replace(regexp_replace(page_url, '(?s)[?#].*', ''), '(?s)\A.*?://[^/]*', ''), '/'), lambda x: x <> '')[1], 'home') AS page
    FROM v WHERE before IS DISTINCT FROM page_url
),
p AS (SELECT session_id, string_agg(page, ' > ' ORDER BY event_time, event_id) AS path FROM t GROUP BY session_id)
SELECT path, count(*) AS sessions, rank() OVER (ORDER BY count(*) DESC) AS path_rank FROM p GROUP BY path
