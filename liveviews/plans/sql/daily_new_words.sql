WITH s AS (SELECT * FROM sentence_source WHERE event_time IS NOT NULL),
w AS (
    SELECT id, event_time, event_time - INTERVAL 5 SECOND AS event_time_with_watermark,
           regexp_replace(replace(lower(replace(tok, 'İ', 'i̇')), 'i̇̇', 'i̇'), '(\pL\pM*)σ(\PL|$)', '\1ς\2', 'g') AS word
    FROM (SELECT id, event_time, unnest(string_split(content, ' ')) AS tok FROM s)
    WHERE tok <> ''
),
f AS (SELECT word, CAST(min(event_time) AS DATE) AS first_day FROM w GROUP BY word),
d AS (SELECT CAST(event_time AS DATE) AS day, count(DISTINCT word) AS distinct_words, count(*) AS occurrences FROM w GROUP BY 1)
SELECT d.day, CAST(coalesce(n.new_words, 0) AS BIGINT) AS new_words, d.distinct_words, d.occurrences
FROM d LEFT JOIN (SELECT first_day AS day, count(*) AS new_words FROM f GROUP BY 1) n ON n.day = d.day
