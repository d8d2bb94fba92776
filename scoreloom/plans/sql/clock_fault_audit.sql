WITH arrivals AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS arrival_date,
           (epoch_us(received_at) - (epoch_us(received_at) % 1000 + 1000) % 1000) // 1000 AS arrival_ms,
           arrival_ms - 604800000 AS earliest_ms
    FROM game_events
)
SELECT arrival_date,
       CASE WHEN timestamp_ms BETWEEN earliest_ms AND arrival_ms THEN 'none'
            WHEN timestamp_ms IS NULL THEN 'missing'
            WHEN timestamp_ms <= 1 THEN 'unset'
            WHEN timestamp_ms::HUGEINT * 1000 BETWEEN earliest_ms AND arrival_ms THEN 'seconds'
            WHEN timestamp_ms // 1000 BETWEEN earliest_ms AND arrival_ms THEN 'microseconds'
            WHEN timestamp_ms > arrival_ms THEN 'ahead'
            ELSE 'behind' END AS fault,
       count(*) AS event_count, count(DISTINCT user_name) AS user_count
FROM arrivals
GROUP BY arrival_date, fault
