SELECT user_name, received_at AS last_seen_at, (sum(score) OVER in_order)::BIGINT AS total_score,
       lead(received_at) OVER in_order AS returned_at
FROM (SELECT user_name, received_at, sum(score) AS score FROM live_events GROUP BY user_name, received_at)
WINDOW in_order AS (PARTITION BY user_name ORDER BY received_at)
QUALIFY epoch_us(coalesce(returned_at, max(received_at) OVER ())) - epoch_us(received_at) > 259200000000
