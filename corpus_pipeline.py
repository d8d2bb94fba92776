"""Build a training corpus: toxicity filtering, deduplication, decontamination, PII redaction and source mixing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels`
and `benchmark` tables, and derives any models or statistics from its own input `docs`. All stages preserve
extra columns, process text without truncation, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from scoreloom.llm.columns import unique_column_name
from scoreloom.llm.decontamination import drop_contaminated
from scoreloom.llm.pii import redact_pii, train_pii
from scoreloom.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    standard_mix,
    training_labels,
)
from scoreloom.llm.simhash import drop_near_duplicates
from scoreloom.llm.toxicity import drop_toxic, train_toxicity
from scoreloom.sources.scratch import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like out-of-vocabulary text."""
    return drop_toxic(
        docs, train_toxicity(docs, training_labels(spark, sf_dir)), TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for modified texts. No rows are dropped."""
    original_text_col = unique_column_name(docs, "original")
    redacted = redact_pii(
        docs.withColumn(original_text_col, col("text")), train_pii(docs)
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets. `epoch` indexes each document's copies."""
    return standard_mix(docs).documents()


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
