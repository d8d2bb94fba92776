SELECT user_name, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
       sum(events)::BIGINT AS event_count, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, sum((pause > 300000 IS TRUE)::INTEGER) OVER (PARTITION BY user_name ORDER BY timestamp_ms) AS number
    FROM (
        SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_name ORDER BY timestamp_ms) AS pause
        FROM moments
    )
)
GROUP BY user_name, number
