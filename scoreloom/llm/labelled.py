"""Holdout splitting and training data sampling for text classifiers."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from scoreloom.llm.columns import text_or_empty
from scoreloom.sources.scratch import Scratch

NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for testing. False for a null ID."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0, lit(False)
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample untruncated labelled texts as `(draw, text, label)`, up to `max_rows` rows and `max_bytes` in total.

    Sampling is hash-based and deterministic, and `draw` is a stable pseudorandom sort key. Texts are
    deduplicated and their labels averaged. Labels other than 0 and 1 are ignored.
    """
    labels_by_doc = labels.filter(col(label_col).cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    mean_labels_df = labels_by_doc.agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    matched_labels_df = mean_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = broadcast(
        matched_labels_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    texts_df = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    deduped_df = (
        texts_df.filter(octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )
    sample_df = scratch.keep(deduped_df.withColumn("draw", xxhash64("text")))

    text_sizes = (
        sample_df.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(size for _, size in text_sizes)
    cutoff_hash = max(
        (
            text_hash
            for (text_hash, _), total in zip(text_sizes, cumulative_bytes)
            if total <= max_bytes
        ),
        default=None,
    )
    return sample_df.filter(col("draw") <= cutoff_hash)
