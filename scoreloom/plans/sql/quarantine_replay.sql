WITH rejected AS (
    SELECT source_file, line FROM checked_lines WHERE NOT is_valid
), attempts AS (
    SELECT *, list_transform(string_split(line, sep),
                             lambda field: regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS fields,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS score,
           CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS timestamp_ms
    FROM rejected JOIN feed_layouts ON contains(line, sep)
    WHERE sep <> '' AND num_fields >= 4
)
SELECT source_file, line, feed_id, fields[1] AS user_name, fields[2] AS team_name, score, timestamp_ms
FROM attempts
WHERE len(fields) = num_fields AND score IS NOT NULL AND timestamp_ms IS NOT NULL
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY line)
