SELECT id, content, event_time FROM sentence_source WHERE event_time IS NOT NULL
