SELECT user_name, team_name, score, timestamp_ms, make_timestamp(timestamp_ms * 1000) AS event_time,
       timestamp_ms - (timestamp_ms % 60000 + 60000) % 60000 AS window_start_ms,
       window_start_ms + 60000 AS window_end_ms
FROM game_events
WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999
