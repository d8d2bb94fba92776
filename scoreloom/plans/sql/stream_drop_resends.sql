SELECT user_name, team_name, score, timestamp_ms, make_timestamp(arrival_us) AS received_at
FROM (SELECT DISTINCT user_name, team_name, score, timestamp_ms, epoch_us(received_at) AS arrival_us FROM live_events)
WINDOW copies AS (PARTITION BY user_name, team_name, score, timestamp_ms ORDER BY arrival_us)
QUALIFY (arrival_us - lag(arrival_us) OVER copies <= 86400000000) IS NOT TRUE
