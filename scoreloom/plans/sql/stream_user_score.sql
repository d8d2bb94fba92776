SELECT user_name, sum(score)::BIGINT AS total_score, count(*) AS event_count FROM logged_events GROUP BY user_name
