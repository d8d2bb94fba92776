SELECT minute_ms AS window_start_ms, minute_ms + 60000 AS window_end_ms, team_name, sum(score)::BIGINT AS total_score
FROM timed_live_events
GROUP BY minute_ms, team_name
