WITH s AS (SELECT * FROM sentence_source WHERE event_time IS NOT NULL),
w AS (
    SELECT id, event_time, event_time - INTERVAL 5 SECOND AS event_time_with_watermark,
           regexp_replace(replace(lower(replace(tok, 'İ', 'i̇')), 'i̇̇', 'i̇'), '(\pL\pM*)σ(\PL|$)', '\1ς\2', 'g') AS word
    FROM (SELECT id, event_time, unnest(string_split(content, ' ')) AS tok FROM s)
    WHERE tok <> ''
)
SELECT word, count(*) AS total_count FROM w GROUP BY word ORDER BY total_count DESC, word LIMIT 10
