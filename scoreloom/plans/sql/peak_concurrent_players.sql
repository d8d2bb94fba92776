WITH steps AS (
    SELECT first_ms AS ms, 1 AS change FROM sessions
    UNION ALL SELECT last_ms + 300000, -1 FROM sessions
    UNION ALL SELECT unnest(range(first_ms // 3600000 * 3600000, last_ms + 300000, 3600000)), 0 FROM sessions
), levels AS (
    SELECT ms, (sum(sum(change)) OVER (ORDER BY ms))::BIGINT AS users, lead(ms) OVER (ORDER BY ms) - ms AS duration
    FROM steps
    GROUP BY ms
)
SELECT ms // 3600000 * 3600000 AS window_start_ms, max(users) AS peak_users,
       first(ms ORDER BY users DESC, ms) AS peak_ms, sum(users * duration) / 3600000 AS mean_users
FROM levels
WHERE users > 0
GROUP BY 1
