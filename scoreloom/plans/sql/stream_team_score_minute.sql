SELECT minute_ms AS window_start_ms, team_name, sum(score)::BIGINT AS total_score
FROM timed_logged_events
GROUP BY minute_ms, team_name
