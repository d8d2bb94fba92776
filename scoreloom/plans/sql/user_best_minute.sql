SELECT * FROM (
    SELECT user_name, timestamp_ms AS end_ms, (sum(score) OVER span)::BIGINT AS best_score,
           (sum(events) OVER span)::BIGINT AS event_count
    FROM moments
    WINDOW span AS (PARTITION BY user_name ORDER BY timestamp_ms RANGE 59999 PRECEDING)
)
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY best_score DESC, end_ms) = 1
