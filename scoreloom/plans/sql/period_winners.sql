SELECT period_id, score_key, sum(score)::BIGINT AS total_score,
       (rank() OVER (PARTITION BY period_id ORDER BY sum(score) DESC))::INTEGER AS place
FROM contest_entries
GROUP BY period_id, score_key
QUALIFY place <= 3
