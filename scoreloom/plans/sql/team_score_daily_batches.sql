SELECT report_date, hour_ms AS window_start_ms, team_name, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, timestamp_ms - (timestamp_ms % 3600000 + 3600000) % 3600000 AS hour_ms,
           try(make_timestamp(hour_ms * 1000)::DATE) AS report_date
    FROM logged_events
    WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999
)
WHERE batch_date - report_date IN (0, 1) AND report_date IN (SELECT batch_date FROM game_lines)
GROUP BY report_date, hour_ms, team_name
