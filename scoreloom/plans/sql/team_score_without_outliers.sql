WITH users AS (
    SELECT hour_ms, user_name,
           sum(sum(score)) OVER the_hour > 0
               AND 2 * sum(score) * count(*) OVER the_hour > 5 * sum(sum(score)) OVER the_hour AS flagged
    FROM timed_live_events
    GROUP BY hour_ms, user_name
    WINDOW the_hour AS (PARTITION BY hour_ms)
)
SELECT hour_ms AS window_start_ms, team_name,
       coalesce(sum(score) FILTER (NOT flagged), 0)::BIGINT AS total_score,
       coalesce(sum(score) FILTER (flagged), 0)::BIGINT AS removed_score,
       count(DISTINCT user_name) FILTER (flagged) AS flagged_users
FROM timed_live_events JOIN users USING (hour_ms, user_name)
GROUP BY hour_ms, team_name
