SELECT feed_id,
       list_transform(string_split(coalesce(line, ''), sep),
                      lambda field: regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS fields,
       fields[1] AS user_name, fields[2] AS team_name,
       CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS score,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS timestamp_ms,
       CASE WHEN feed_layouts.feed_id IS NULL THEN 'no_layout'
            WHEN (sep <> '' AND num_fields >= 4) IS NOT TRUE THEN 'bad_layout'
            WHEN len(fields) <> num_fields THEN 'field_count'
            WHEN score IS NULL OR timestamp_ms IS NULL THEN 'bad_number'
            ELSE 'ok' END AS outcome
FROM feed_lines LEFT JOIN feed_layouts USING (feed_id)
