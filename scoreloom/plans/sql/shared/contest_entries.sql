SELECT period_id, coalesce(start_ms, 1) AS start_ms, window_ms, timestamp_ms, score,
       CASE WHEN key_field = 'team' THEN team_name ELSE user_name END AS score_key
FROM live_events JOIN score_periods
  ON timestamp_ms > coalesce(start_ms, 1) AND (stop_ms IS NULL OR timestamp_ms < stop_ms)
WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999
