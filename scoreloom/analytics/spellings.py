"""Detect variants of the same name that are scored as separate keys."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, min_by, struct

from scoreloom.functions.sums import finalize_sum_columns, wide_sum
from scoreloom.functions.text import trim
from scoreloom.operators.totals import TEAM, USER, score_key
from scoreloom.sources.scratch import materialize


def find_name_variants(events: DataFrame) -> DataFrame:
    """Return user and team names that have multiple variants, with per-variant metrics and the group's total score.

    Variants differ only in surrounding whitespace, case or Unicode composition. `main_key` is the
    variant with the most events, with ties broken by name, ascending. Blank names are excluded.
    """
    keyed_events = events.withColumn("key_field", explode(lit([USER, TEAM])))
    name_stats = keyed_events.groupBy("key_field", score_key(col("key_field"))).agg(
        count("*").alias("event_count"), wide_sum("score").alias("total_score")
    )
    normalized = materialize(
        name_stats.withColumn("folded", _normalize_and_casefold(trim(col("score_key"))))
    ).filter("folded != ''")
    group_stats = normalized.groupBy("key_field", "folded").agg(
        min_by("score_key", struct(-col("event_count"), "score_key")).alias("main_key"),
        wide_sum("total_score").alias("group_score"),
        count("*").alias("spellings"),
    )
    variants = normalized.join(
        group_stats.filter(col("spellings") > 1), ["key_field", "folded"]
    )
    return finalize_sum_columns(
        variants.select(*name_stats.columns, "main_key", "group_score")
    )


def _normalize_and_casefold(name: Column) -> Column:
    """Normalize for Unicode caseless matching, using a UDF because Spark lacks normalization and full case folding."""

    @arrow_udf("string")
    def casefold_udf(names: pa.Array) -> pa.Array:
        decomposed = (unicodedata.normalize("NFD", text) for text in names.to_pylist())
        return pa.array(
            [unicodedata.normalize("NFD", text.casefold()) for text in decomposed],
            pa.string(),
        )

    return casefold_udf(name)
