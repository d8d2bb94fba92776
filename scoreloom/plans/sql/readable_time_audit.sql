WITH compared AS (
    SELECT batch_date, try_strptime(fields[5], '%Y-%m-%d %H:%M:%S.%g') AS readable,
           CASE WHEN strftime(readable, '%Y-%m-%d %H:%M:%S.%g') = fields[5] AND year(readable) BETWEEN 1 AND 9999
                THEN epoch_ms(readable) - timestamp_ms END AS offset_ms
    FROM timed_logged_events
)
SELECT batch_date,
       CASE WHEN offset_ms IS NULL THEN 'unreadable'
            WHEN offset_ms = 0 THEN 'equal'
            WHEN offset_ms % 900000 = 0 AND abs(offset_ms) <= 14 * 3600000 THEN 'zone_offset'
            ELSE 'different' END AS verdict,
       count(*) AS line_count
FROM compared
GROUP BY batch_date, verdict
