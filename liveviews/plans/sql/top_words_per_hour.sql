WITH s AS (SELECT * FROM sentence_source WHERE event_time IS NOT NULL),
w AS (
    SELECT id, event_time, event_time - INTERVAL 5 SECOND AS event_time_with_watermark,
           regexp_replace(replace(lower(replace(tok, 'İ', 'i̇')), 'i̇̇', 'i̇'), '(\pL\pM*)σ(\PL|$)', '\1ς\2', 'g') AS word
    FROM (SELECT id, event_time, unnest(string_split(content, ' ')) AS tok FROM s)
    WHERE tok <> ''
),
hc AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time_with_watermark) AS hour_start, word, count(*) AS count FROM w GROUP BY 1, 2)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, word) AS rank FROM hc
) WHERE rank <= 10
