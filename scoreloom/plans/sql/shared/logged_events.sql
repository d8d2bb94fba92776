SELECT * FROM checked_lines WHERE is_valid
