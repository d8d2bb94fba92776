SELECT printf('user: %s, total_score: %d', regexp_replace(user_name, '[\r\n]', ' ', 'g'), sum(score)::BIGINT) AS line
FROM live_events
GROUP BY user_name
