WITH played AS (
    SELECT play_date AS played_on, team_name, sum(score) AS score FROM timed_live_events GROUP BY play_date, team_name
), standings AS (
    SELECT play_date, team_name, coalesce(sum(score) FILTER (played_on = play_date), 0)::BIGINT AS day_score,
           sum(score)::BIGINT AS total_score,
           rank() OVER (PARTITION BY play_date ORDER BY sum(score) DESC) AS team_rank
    FROM (SELECT DISTINCT play_date FROM timed_live_events) JOIN played ON played_on <= play_date
    GROUP BY play_date, team_name
)
SELECT *, lag(team_rank) OVER (PARTITION BY team_name ORDER BY play_date) AS previous_rank FROM standings
