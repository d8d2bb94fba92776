WITH running AS (
    SELECT team_name, epoch_us(received_at) AS arrival_us,
           (sum(sum(score)) OVER (PARTITION BY team_name ORDER BY received_at))::BIGINT AS total_score
    FROM live_events
    GROUP BY team_name, received_at
)
SELECT team_name, total_score // 1000 * 1000 AS milestone, make_timestamp(arrival_us) AS reached_at, total_score
FROM running
WHERE total_score >= 1000
WINDOW earlier AS (PARTITION BY team_name ORDER BY arrival_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY milestone > coalesce(max(total_score // 1000 * 1000) OVER earlier, 0)
