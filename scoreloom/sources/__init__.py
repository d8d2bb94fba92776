"""I/O for input tables, text files, scratch space and stored result tables."""
