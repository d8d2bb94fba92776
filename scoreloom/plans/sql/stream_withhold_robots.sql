WITH verdicts AS (
    SELECT user_name, reviewed_at, arg_max(is_robot, review_id) AS is_robot
    FROM player_reviews
    WHERE is_robot IS NOT NULL
    GROUP BY user_name, reviewed_at
)
SELECT team_name, coalesce(sum(score) FILTER (is_robot IS NOT TRUE), 0)::BIGINT AS counted_score,
       coalesce(sum(score) FILTER (is_robot), 0)::BIGINT AS withheld_score,
       count(*) FILTER (is_robot) AS withheld_events
FROM live_events ASOF LEFT JOIN verdicts ON live_events.user_name = verdicts.user_name AND received_at >= reviewed_at
GROUP BY team_name
