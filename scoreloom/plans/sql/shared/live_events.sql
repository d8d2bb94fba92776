SELECT * FROM game_events
WHERE user_name IS NOT NULL AND team_name IS NOT NULL AND score IS NOT NULL AND timestamp_ms IS NOT NULL
