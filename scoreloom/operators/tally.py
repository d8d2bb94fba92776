"""Scores, rejected lines and error counts from a single pass over the raw logs.

Reading and parsing the logs is by far the most expensive part of a job. It is done once to produce
a much smaller aggregate table, from which all of the job's outputs are derived.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
)

from scoreloom.functions.sums import wide_sum
from scoreloom.operators.parsing import OK, error_counts, is_valid
from scoreloom.sources.scratch import Scratch

_COPIES_PER_BLOCK = 4096


def aggregate_lines(validated: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate validated lines to `line_count`, a wide-integer `score` sum and `parse_errors` per key.

    Rejected lines have null event columns, so they are grouped under null for keys derived from those columns.
    """
    return validated.groupBy(*keys).agg(
        count("*").alias("line_count"),
        wide_sum("score").alias("score"),
        F.sum(size("errors")).alias("parse_errors"),
    )


class LineAggregates:
    """Validated lines aggregated by `keys`, preserving the contents of rejected lines."""

    def __init__(
        self, validated: DataFrame, keys: Sequence[Column | str], scratch: Scratch
    ):
        # Group duplicate rejects only within an input partition, so that heavy duplication does not cause skew.
        reject = struct(
            "source_file",
            "line",
            "outcome",
            "errors",
            spark_partition_id().alias("partition"),
        )
        tagged = validated.withColumn("reject", when(~is_valid(), reject))
        self._rows = scratch.keep(
            aggregate_lines(tagged, *keys, "reject").drop("parse_errors")
        )

    def scores(self) -> DataFrame:
        """Return the keys, `line_count` and wide-integer `score` sum of the valid lines."""
        return self._rows.filter(isnull("reject.outcome")).drop("reject")

    def rejects(self) -> DataFrame:
        """Return one row per rejected line, with its keys, `source_file`, `line`, `outcome` and `errors`."""
        num_copies = col("line_count")
        remaining_counts = sequence(num_copies, lit(1), lit(-_COPIES_PER_BLOCK))
        copy_indices = sequence(lit(1), least("remaining", lit(_COPIES_PER_BLOCK)))
        return (
            self._rows.filter(isnotnull("reject.outcome"))
            .withColumn("remaining", explode(remaining_counts))
            .withColumn("copy", explode(copy_indices))
            .select("*", "reject.*")
            .drop("reject", "partition", "remaining", "copy", "line_count", "score")
        )

    def counts(self, *keys: str) -> DataFrame:
        """Return line and error counts, overall or grouped by a subset of the aggregation keys."""
        outcome = coalesce("reject.outcome", lit(OK)).alias("outcome")
        lines = self._rows.select(*keys, outcome, "reject.errors", "line_count")
        return lines.groupBy(*keys).agg(*error_counts(col("line_count")))
