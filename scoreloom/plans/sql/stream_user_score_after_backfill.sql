SELECT user_name, coalesce(logged, 0)::BIGINT AS backfill_score, coalesce(live, 0)::BIGINT AS live_score,
       backfill_score + live_score AS total_score
FROM (SELECT user_name, sum(score) AS logged FROM logged_events GROUP BY user_name)
FULL JOIN (SELECT user_name, sum(score) AS live FROM live_events GROUP BY user_name) USING (user_name)
