SELECT period_id,
       CASE WHEN window_ms > 0 THEN (timestamp_ms - (timestamp_ms % window_ms + window_ms::HUGEINT) % window_ms)::BIGINT
            ELSE start_ms END AS window_start_ms,
       score_key, sum(score)::BIGINT AS total_score
FROM contest_entries
GROUP BY period_id, window_start_ms, score_key
