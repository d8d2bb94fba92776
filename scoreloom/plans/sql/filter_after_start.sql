SELECT user_name, team_name, score, timestamp_ms FROM game_events WHERE timestamp_ms > 1
