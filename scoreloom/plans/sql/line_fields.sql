SELECT len(raw)::INTEGER AS field_count,
       raw[1] AS user_field, raw[2] AS team_field, raw[3] AS score_field, raw[4] AS time_field
FROM line_fields
