SELECT make_timestamp(minute_ms * 1000) AS result_time, team_name, sum(score)::BIGINT AS total_score
FROM timed_live_events
GROUP BY minute_ms, team_name
