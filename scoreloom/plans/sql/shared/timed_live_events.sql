SELECT *, timestamp_ms // 60000 * 60000 AS minute_ms, timestamp_ms // 3600000 * 3600000 AS hour_ms,
       DATE '1970-01-01' + (timestamp_ms // 86400000)::INTEGER AS play_date
FROM live_events
WHERE timestamp_ms > 1 AND timestamp_ms < 253402300800000
