SELECT printf('user: %s, total_score: %d', user_name, sum(score)::BIGINT) AS line FROM live_events GROUP BY user_name
