"""Scoring for online team games on Apache Spark, from raw logs to totals, leaderboards and live tables."""

__version__ = "0.1.0"
