SELECT printf('start: %d, team: %s, total_score: %d', minute_ms, team_name, sum(score)::BIGINT) AS line
FROM timed_live_events
GROUP BY minute_ms, team_name
