SELECT *,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (
    SELECT regexp_replace(user_name, '[\r\n]', ' ', 'g') AS user_name,
           (sum(score) FILTER (batch_date BETWEEN '2024-02-26' AND '2024-03-03'))::BIGINT AS old_score,
           (sum(score) FILTER (batch_date BETWEEN '2024-02-27' AND '2024-03-04'))::BIGINT AS new_score
    FROM logged_events
    GROUP BY 1
)
WHERE old_score IS DISTINCT FROM new_score
