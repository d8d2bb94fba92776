WITH checked AS (
    SELECT *, (epoch_us(received_at) - (epoch_us(received_at) % 1000 + 1000) % 1000) // 1000 AS arrival_ms,
           (timestamp_ms BETWEEN arrival_ms - 604800000 AND arrival_ms) IS NOT TRUE AS repaired,
           CASE WHEN repaired THEN arrival_ms ELSE timestamp_ms END AS time_ms
    FROM game_events
    WHERE user_name IS NOT NULL AND team_name IS NOT NULL AND score IS NOT NULL
)
SELECT time_ms - (time_ms % 3600000 + 3600000) % 3600000 AS window_start_ms, team_name,
       sum(score)::BIGINT AS total_score, count(*) AS event_count, count(*) FILTER (repaired) AS repaired_events
FROM checked
GROUP BY window_start_ms, team_name
