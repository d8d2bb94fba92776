SELECT team_name, minute_ms AS window_start_ms, sum(score)::BIGINT AS minute_score,
       (sum(sum(score)) OVER (PARTITION BY team_name ORDER BY minute_ms))::BIGINT AS running_score
FROM timed_live_events
GROUP BY team_name, minute_ms
