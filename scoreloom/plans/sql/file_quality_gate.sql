SELECT batch_date, source_file, count(*) AS line_count, count(*) FILTER (NOT is_valid) AS rejected_lines,
       rejected_lines * 10 <= line_count AS accepted,
       CASE WHEN accepted THEN line_count - rejected_lines ELSE 0 END AS loaded_events
FROM checked_lines
GROUP BY batch_date, source_file
