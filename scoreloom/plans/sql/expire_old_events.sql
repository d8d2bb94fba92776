SELECT DATE '1970-01-01' + floor(epoch_us(received_at) / 86400000000)::INTEGER AS arrival_date, user_name, team_name,
       if(arrival_date < DATE '2024-03-04', 'archive', 'events') AS held_in,
       count(*) AS event_count, sum(score)::BIGINT AS total_score
FROM live_events
GROUP BY 1, 2, 3
