SELECT fields[3] AS score_field, fields[4] AS time_field, score, timestamp_ms FROM line_fields
