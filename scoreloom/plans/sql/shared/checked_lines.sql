SELECT *, fields[1] AS user_name, fields[2] AS team_name,
       len(fields) <> 5 AS bad_count,
       len(fields) = 5 AND score IS NULL AS bad_score,
       len(fields) = 5 AND timestamp_ms IS NULL AS bad_timestamp,
       NOT (bad_count OR bad_score OR bad_timestamp) AS is_valid
FROM line_fields
