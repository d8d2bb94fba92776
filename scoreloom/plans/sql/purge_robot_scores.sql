WITH verdicts AS (
    SELECT user_name, is_robot FROM player_reviews WHERE is_robot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT team_name, count(DISTINCT user_name) FILTER (is_robot) AS removed_users,
       count(*) FILTER (is_robot) AS removed_events, sum(score)::BIGINT AS score_before,
       (sum(score) FILTER (is_robot IS NOT TRUE))::BIGINT AS score_after
FROM live_events LEFT JOIN verdicts USING (user_name)
GROUP BY team_name
HAVING removed_events > 0
