SELECT hour_ms AS window_start_ms, team_name, slot_end_ms, sum(score)::BIGINT AS added_score,
       (sum(sum(score)) OVER (PARTITION BY hour_ms, team_name ORDER BY slot_end_ms))::BIGINT AS total_score,
       slot_end_ms > hour_ms + 3600000 AS is_late
FROM (
    SELECT *, epoch_us(received_at) AS arrival_us,
           (arrival_us - (arrival_us % 300000000 + 300000000) % 300000000) // 1000 + 300000 AS slot_end_ms
    FROM timed_live_events
)
GROUP BY hour_ms, team_name, slot_end_ms
