SELECT window_start_ms, team_name, total_score, event_count, repaired_events FROM repaired_hours
