SELECT grain, timestamp_ms // window_ms * window_ms AS window_start_ms, team_name,
       sum(score)::BIGINT AS total_score, count(*) AS event_count, count(DISTINCT user_name) AS user_count
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS window_ms
    FROM timed_live_events
)
GROUP BY grain, window_start_ms, team_name
