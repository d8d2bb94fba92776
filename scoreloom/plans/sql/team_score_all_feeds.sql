SELECT timestamp_ms // 3600000 * 3600000 AS window_start_ms, team_name, sum(score)::BIGINT AS total_score,
       count(DISTINCT source) AS source_count
FROM (
    SELECT 'logs' AS source, team_name, score, timestamp_ms FROM logged_events
    UNION ALL
    SELECT feed_id::VARCHAR, team_name, score, timestamp_ms FROM checked_feed_lines WHERE outcome = 'ok'
)
WHERE timestamp_ms > 1 AND timestamp_ms < 253402300800000
GROUP BY window_start_ms, team_name
