SELECT source_file, line FROM checked_lines WHERE NOT bad_count
