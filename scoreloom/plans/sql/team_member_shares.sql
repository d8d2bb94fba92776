SELECT team_name, user_name, sum(score)::BIGINT AS user_score,
       (sum(sum(score)) OVER (PARTITION BY team_name))::BIGINT AS team_score,
       user_score / nullif(team_score, 0) AS score_share,
       rank() OVER (PARTITION BY team_name ORDER BY sum(score) DESC) AS member_rank
FROM live_events
GROUP BY team_name, user_name
