SELECT feed_id, outcome, user_name, team_name, score, timestamp_ms FROM checked_feed_lines WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT feed_id, outcome FROM checked_feed_lines WHERE outcome <> 'ok'
