SELECT batch_date, source_file, coalesce(line, '') AS line,
       string_split(coalesce(line, ''), ',') AS raw,
       list_transform(raw, lambda field: regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS fields,
       CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS score,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS timestamp_ms
FROM game_lines
