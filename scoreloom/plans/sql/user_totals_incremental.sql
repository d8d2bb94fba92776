SELECT user_name, sum(score)::BIGINT AS total_score, count(*) AS event_count,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM logged_events
GROUP BY user_name
