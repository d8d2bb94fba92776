"""Batch jobs that write reports or maintain stored tables. Each is safe to retry after a failure."""
