WITH play AS (
    SELECT user_name, sum(score) AS played FROM live_events GROUP BY user_name
), bonus AS (
    SELECT score_key AS user_name, sum(score) AS granted
    FROM bonus_scores
    WHERE score_key IS NOT NULL AND score IS NOT NULL
    GROUP BY score_key
)
SELECT user_name, coalesce(played, 0)::BIGINT AS play_score, coalesce(granted, 0)::BIGINT AS bonus_score,
       play_score + bonus_score AS total_score,
       CASE WHEN granted IS NULL THEN 'kept' WHEN played IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM play FULL JOIN bonus USING (user_name)
