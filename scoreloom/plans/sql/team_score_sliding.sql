SELECT (timestamp_ms // 600000 - back) * 600000 AS window_start_ms, window_start_ms + 3600000 AS window_end_ms,
       team_name, sum(score)::BIGINT AS total_score
FROM (SELECT *, unnest(range(6)) AS back FROM timed_live_events)
GROUP BY window_start_ms, team_name
