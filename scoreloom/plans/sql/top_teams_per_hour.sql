WITH teams AS (
    SELECT hour_ms, team_name, (sum(sum(score)) OVER (PARTITION BY hour_ms, team_name))::BIGINT AS total_score,
           user_name AS top_user, sum(score)::BIGINT AS top_user_score
    FROM timed_live_events
    GROUP BY hour_ms, team_name, user_name
    QUALIFY row_number() OVER (PARTITION BY hour_ms, team_name ORDER BY sum(score) DESC, user_name) = 1
)
SELECT hour_ms AS window_start_ms,
       (row_number() OVER (PARTITION BY hour_ms ORDER BY total_score DESC, team_name))::INTEGER AS place,
       team_name, total_score, top_user, top_user_score
FROM teams
QUALIFY place <= 10
