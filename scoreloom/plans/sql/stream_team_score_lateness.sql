SELECT hour_ms AS window_start_ms, team_name,
       coalesce(sum(score) FILTER (after_end_us < 0), 0)::BIGINT AS on_time_score,
       coalesce(sum(score) FILTER (after_end_us >= 0), 0)::BIGINT AS late_score,
       sum(score)::BIGINT AS total_score
FROM (SELECT *, epoch_us(received_at) - (hour_ms::HUGEINT + 3600000) * 1000 AS after_end_us FROM timed_live_events)
WHERE after_end_us < 7200000000
GROUP BY hour_ms, team_name
