SELECT play_date, (row_number() OVER (PARTITION BY play_date ORDER BY sum(score) DESC, user_name))::INTEGER AS place,
       user_name, sum(score)::BIGINT AS total_score
FROM timed_live_events
GROUP BY play_date, user_name
QUALIFY place <= 10
