SELECT count(*) AS input_lines,
       count(*) FILTER (NOT is_valid) AS rejected_lines,
       count(*) FILTER (bad_count) AS field_count_errors,
       count(*) FILTER (bad_score) AS score_errors,
       count(*) FILTER (bad_timestamp) AS timestamp_errors,
       field_count_errors + score_errors + timestamp_errors AS parse_errors
FROM checked_lines
