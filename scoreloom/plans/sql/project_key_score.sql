SELECT user_name AS score_key, score FROM live_events
