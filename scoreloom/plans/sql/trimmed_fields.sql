SELECT len(fields)::INTEGER AS field_count,
       fields[1] AS user_field, fields[2] AS team_field, fields[3] AS score_field, fields[4] AS time_field
FROM line_fields
