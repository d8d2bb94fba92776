SELECT source_file, line, score, timestamp_ms FROM logged_events
