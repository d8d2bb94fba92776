SELECT source_file, 'ok' AS outcome, user_name, team_name, score, timestamp_ms FROM logged_events
UNION ALL BY NAME
SELECT source_file, CASE WHEN bad_count THEN 'field_count' ELSE 'bad_number' END AS outcome, line AS rejected_line
FROM checked_lines
WHERE NOT is_valid
