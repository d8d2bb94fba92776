"""Predefined queries. Each takes a SparkSession and `sf_dir`, the input table directory, and returns a DataFrame.

Queries that run a job write its outputs to the shared directory, where they last until the application exits.
To persist the outputs, call the job in `scoreloom.jobs` or `scoreloom.streaming` with your own output path.
"""
