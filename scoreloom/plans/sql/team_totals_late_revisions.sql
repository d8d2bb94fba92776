SELECT hour_ms AS window_start_ms, team_name, batch_date, (row_number() OVER by_batch)::INTEGER AS revision,
       sum(score)::BIGINT AS added_score, (sum(sum(score)) OVER by_batch)::BIGINT AS total_score
FROM timed_logged_events
GROUP BY hour_ms, team_name, batch_date
WINDOW by_batch AS (PARTITION BY hour_ms, team_name ORDER BY batch_date)
