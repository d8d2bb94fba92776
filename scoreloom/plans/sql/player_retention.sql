WITH cohorts AS (
    SELECT user_name, min(play_date) AS cohort_date, count(*) OVER (PARTITION BY min(play_date)) AS cohort_size
    FROM timed_live_events
    GROUP BY user_name
)
SELECT cohort_date, (play_date - cohort_date)::INTEGER AS day_offset, count(DISTINCT user_name) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM timed_live_events JOIN cohorts USING (user_name)
GROUP BY cohort_date, play_date, cohort_size
