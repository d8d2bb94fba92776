SELECT printf('{User:%s Team:%s Score:%d Timestamp:%d}', user_name, team_name, score, timestamp_ms) AS line
FROM live_events
