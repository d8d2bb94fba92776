SELECT score_key, sum(score)::BIGINT AS total_score
FROM bonus_scores
WHERE score_key IS NOT NULL AND score IS NOT NULL
GROUP BY score_key
