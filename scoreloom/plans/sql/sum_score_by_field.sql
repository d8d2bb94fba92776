SELECT 'team' AS key_field, team_name AS score_key, sum(score)::BIGINT AS total_score
FROM live_events
GROUP BY team_name
UNION ALL
SELECT 'user', user_name, sum(score)::BIGINT FROM live_events GROUP BY user_name
UNION ALL
SELECT 'Team', user_name, sum(score)::BIGINT FROM live_events GROUP BY user_name
