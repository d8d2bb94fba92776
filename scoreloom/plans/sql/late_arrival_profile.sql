SELECT batch_date, (batch_date - play_date)::INTEGER AS days_late, count(*) AS event_count,
       sum(score)::BIGINT AS total_score, count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS batch_share
FROM timed_logged_events
GROUP BY batch_date, play_date
