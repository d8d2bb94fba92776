SELECT user_name, first_ms, last_ms, event_count, total_score FROM sessions
