SELECT user_name, team_name, score, timestamp_ms,
       CASE WHEN timestamp_ms > 1 AND timestamp_ms < 253402300800000
            THEN DATE '1970-01-01' + (timestamp_ms // 86400000)::INTEGER END AS event_date,
       batch_date
FROM logged_events
