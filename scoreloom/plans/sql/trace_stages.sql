WITH rendered AS (
    SELECT printf('{User:%s Team:%s Score:%d Timestamp:%d}', user_name, team_name, score, timestamp_ms) AS event,
           timestamp_ms > 1 AND timestamp_ms < 253402300800000 AS is_timed
    FROM logged_events
), totals AS (
    SELECT minute_ms, team_name, sum(score)::BIGINT AS total FROM timed_logged_events GROUP BY minute_ms, team_name
)
SELECT 'parsed' AS stage, event AS line FROM rendered
UNION ALL
SELECT 'timestamped', 'ts--- ' || event FROM rendered WHERE is_timed
UNION ALL
SELECT 'windowed', event FROM rendered WHERE is_timed
UNION ALL
SELECT 'summed', printf('teamscore++++ (%s,%d)', team_name, total) FROM totals
UNION ALL
SELECT 'formatted', printf('formatted==== start: %d, team: %s, total_score: %d', minute_ms, team_name, total)
FROM totals
