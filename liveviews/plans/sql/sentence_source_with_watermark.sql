SELECT id, content, event_time, event_time - INTERVAL 5 SECOND AS event_time_with_watermark
FROM sentence_source WHERE event_time IS NOT NULL
