WITH switches AS (
    SELECT *, team_name IS DISTINCT FROM lag(team_name) OVER (PARTITION BY user_name ORDER BY timestamp_ms, team_name)
              AS switched
    FROM moments
), numbered AS (
    SELECT *, (sum(switched::INTEGER) OVER (PARTITION BY user_name ORDER BY timestamp_ms, team_name))::BIGINT AS stint
    FROM switches
)
SELECT user_name, stint, team_name, min(timestamp_ms) AS from_ms,
       lead(min(timestamp_ms)) OVER (PARTITION BY user_name ORDER BY stint) AS to_ms,
       sum(events)::BIGINT AS event_count, sum(score)::BIGINT AS total_score
FROM numbered
GROUP BY user_name, stint, team_name
