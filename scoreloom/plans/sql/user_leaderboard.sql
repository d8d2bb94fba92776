SELECT user_name, total_score, rank() OVER (ORDER BY total_score DESC) AS user_rank,
       min(total_score) OVER (ORDER BY total_score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - total_score
           AS points_behind
FROM (SELECT user_name, sum(score)::BIGINT AS total_score FROM logged_events GROUP BY user_name)
