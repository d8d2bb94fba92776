"""Data quality query for player and team names. Runs Python code on one row per distinct name."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.analytics.spellings import find_name_variants
from scoreloom.plans.inputs import load_live_events


def name_spelling_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return players and teams whose scores are split across spelling variants, with their combined totals."""
    return find_name_variants(load_live_events(spark, sf_dir))
