SELECT source_file, line, 'field_count' AS reason FROM checked_lines WHERE bad_count
UNION ALL
SELECT source_file, line, 'bad_score' FROM checked_lines WHERE bad_score
UNION ALL
SELECT source_file, line, 'bad_timestamp' FROM checked_lines WHERE bad_timestamp
