"""Mix data sources to target weights using native Spark expressions.

Each source's target is filled with full epochs first. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document gets an exponential sampling key divided
by its quality, and documents are selected in key order until their cumulative size meets the budget.

To avoid sorting an entire source, sizes are aggregated into narrow key buckets, and only the bucket
where the running total crosses the budget is sorted. The result is one cutoff key per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scoreloom.llm.columns import unique_column_name, text_or_empty
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3

_MIN_QUALITY = 1e-9
_MAX_QUALITY = 1e9
_RANDOM_BITS = 52
_SYMBOL_PATTERN = r"[!#$%&*<=>^_{|}~]"


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def prose_quality(text: Column | str = "text") -> Column:
    """Return a quality weight that is 1 for plain prose and drops to 0.5 when 5% of the characters are symbols."""
    symbol_ratio = regexp_count(text_or_empty(text), lit(_SYMBOL_PATTERN)) / greatest(
        length(text), lit(1)
    )
    return 1 / (1 + 20 * symbol_ratio)


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `weights` round-robin to sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(weights)), source_idx % len(weights)))
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets how many times each document appears in the mix. See `plan_mix`."""

    docs: DataFrame
    key: Column
    measured: DataFrame
    sources: DataFrame

    def report(self) -> DataFrame:
        """Return, per input row, its source's size and target, its number of `copies`, and their total size (`taken`)."""
        joined_df = self.measured.withColumnRenamed("source", "own").join(
            self.sources, expr("own <=> source")
        )
        copies = _num_copies(col("key"), col("epochs"), col("last_key"))
        sampled_size = (copies * col("size")).alias("taken")
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with one row per copy, numbered from 1 in `epoch`. Any existing `epoch` column is replaced."""
        plan_col = unique_column_name(self.docs, "plan")
        plans_df = self.sources.select(
            struct("source", "epochs", "last_key").alias(plan_col)
        )
        plan = col(plan_col)
        joined_df = self.docs.join(plans_df, col("source").eqNullSafe(plan.source))
        epochs = array_remove(
            sequence(lit(0), _num_copies(self.key, plan.epochs, plan.last_key)), 0
        )
        return (
            joined_df.withColumn(plan_col, explode(epochs))
            .withColumn("epoch", plan)
            .drop(plan_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `(doc_id, text, source)` rows whose total size is `share` times the input size.

    `weights` has one `(source, weight)` row per source to include; null is treated as a regular source.
    Targets are proportional to the weights and capped at `max_epochs` times the source size, with the
    excess redistributed by weight. Documents are never split, and each source ends up within half a
    document of its target. `size` defaults to the word count, and `quality` defaults to uniform.

    Null and empty texts have size 0, and a source of size 0 has target 0. Rows with null, zero or
    negative quality are sampled last. Random draws are deterministic given `seed`, ID and text, so
    duplicate rows are included or excluded together, like one large document. Empty input gives empty output.
    """
    scratch = Scratch(docs.sparkSession)
    key = _sampling_key(lit(1.0) if quality is None else quality, seed)
    size = word_count() if size is None else greatest(size, lit(0)).cast("bigint")
    doc_stats_df = scratch.keep(
        docs.select("doc_id", "source", size.alias("size"), key.alias("key"))
    )

    combined_df = doc_stats_df.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources_df = combined_df.groupBy("source").agg(
        count("size").alias("documents"),
        F.sum("size").alias("source_size"),
        greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
    )
    targets_df = _with_targets(sources_df.filter("documents > 0"), share, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    budget = col("target") - epochs * col("source_size")
    budgets_df = scratch.keep(
        targets_df.withColumns({"epochs": epochs, "budget": budget})
    )

    cutoffs_df = budgets_df.join(
        _find_cutoff_keys(doc_stats_df, budgets_df, scratch),
        expr("own <=> source"),
        "left",
    )
    plans_df = scratch.keep(
        cutoffs_df.select("source", "source_size", "target", "epochs", "last_key")
    )
    return MixPlan(docs, key, doc_stats_df, broadcast_if_small(plans_df))


def _sampling_key(quality: Column, seed: int) -> Column:
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    weight = least(
        greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)),
        lit(_MAX_QUALITY),
    )
    return -log((random_bits + 0.5) / 2**_RANDOM_BITS) / weight


def _num_copies(key: Column, epochs: Column, cutoff_key: Column) -> Column:
    return epochs + when(key <= cutoff_key, 1).otherwise(0)


def _with_targets(sources_df: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a `target` size to each source row using weighted water-filling.

    Sources saturate in order of cap per unit of weight. For each source, assuming all earlier ones
    are saturated gives a candidate fill level for the rest. The actual level is the maximum candidate.
    """
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_level = try_divide(cap, weight)
    saturation_window = Window.orderBy(saturation_level, "source")
    remaining_size = share * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(saturation_window) - cap
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(desc(saturation_level), desc("source"))
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_size, remaining_weight)
    )
    return levels_df.withColumn(
        "target", least(cap, weight * F.max("level").over(global_window))
    ).drop("level")


def _find_cutoff_keys(
    doc_stats_df: DataFrame, budgets_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `(own, last_key)`: each source and the sampling key at which its cumulative size is closest to the budget."""
    # This resolution makes the number of buckets per source roughly equal to the number of documents per bucket.
    resolutions_df = budgets_df.select(
        "source", "budget", sqrt("documents").alias("fineness")
    )
    joined_df = doc_stats_df.withColumnRenamed("source", "own").join(
        broadcast_if_small(resolutions_df), expr("own <=> source")
    )
    bucketed_df = joined_df.select(
        "own",
        "key",
        "size",
        "budget",
        floor(log("key") * col("fineness")).alias("band"),
    )

    def filter_by_remaining_budget(
        df: DataFrame, budget_col: str, order_col: str
    ) -> DataFrame:
        preceding_size = F.sum("size").over(
            Window.partitionBy("own").orderBy(order_col)
        ) - col("size")
        return df.withColumn("room", col(budget_col) - preceding_size).filter(
            "room > 0"
        )

    bucket_totals_df = bucketed_df.groupBy("own", "band", "budget").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    buckets_df = scratch.keep(
        filter_by_remaining_budget(bucket_totals_df, "budget", "band")
    )
    boundary_buckets_df = buckets_df.filter("size > room").select(
        col("own").alias("source"), col("band").alias("edge"), "room"
    )
    boundary_docs_df = bucketed_df.join(
        broadcast_if_small(boundary_buckets_df), expr("own <=> source AND band = edge")
    )
    boundary_keys_df = filter_by_remaining_budget(
        boundary_docs_df.groupBy("own", "key", "room").agg(F.sum("size").alias("size")),
        "room",
        "key",
    )
    selected_df = buckets_df.filter("size <= room").unionByName(
        boundary_keys_df.filter("size <= 2 * room"), allowMissingColumns=True
    )
    return selected_df.groupBy("own").agg(F.max("key").alias("last_key"))
