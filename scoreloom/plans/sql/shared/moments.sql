SELECT user_name, timestamp_ms, team_name, count(*) AS events, sum(score) AS score
FROM timed_live_events
GROUP BY user_name, timestamp_ms, team_name
