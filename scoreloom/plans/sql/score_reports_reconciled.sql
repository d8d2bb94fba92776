SELECT count(*) AS input_lines,
       count(*) FILTER (NOT is_valid) AS rejected_lines,
       count(DISTINCT user_name) FILTER (is_valid) AS user_lines,
       coalesce(sum(score) FILTER (is_valid), 0)::BIGINT AS user_total,
       count(DISTINCT (timestamp_ms // 60000, team_name)) FILTER (is_valid AND is_timed) AS team_lines,
       coalesce(sum(score) FILTER (is_valid AND is_timed), 0)::BIGINT AS team_total,
       count(*) FILTER (is_valid AND NOT is_timed) AS outside_events,
       coalesce(sum(score) FILTER (is_valid AND NOT is_timed), 0)::BIGINT AS outside_total
FROM (SELECT *, timestamp_ms > 1 AND timestamp_ms < 253402300800000 AS is_timed FROM checked_lines)
