SELECT user_name, count(*) AS event_count, sum(score)::BIGINT AS total_score,
       count(*) FILTER (nth = 1) AS distinct_events, (sum(score) FILTER (nth = 1))::BIGINT AS distinct_score
FROM (SELECT *, row_number() OVER (PARTITION BY user_name, team_name, score, timestamp_ms) AS nth FROM logged_events)
GROUP BY user_name
HAVING max(nth) > 1
