SELECT user_name, team_name, team_name AS score_key FROM live_events
