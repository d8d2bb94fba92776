SELECT last_ms // 3600000 * 3600000 AS window_start_ms, count(*) AS session_count,
       avg(last_ms - first_ms) AS mean_length_ms, max(last_ms - first_ms) AS max_length_ms
FROM sessions
GROUP BY window_start_ms
