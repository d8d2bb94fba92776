"""Mergeable sketches, sized to meet the reports' accuracy guarantees."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch that tracks k values has a count error below 3.5 / k of the row count.
_TRACKED_ITEMS_FACTOR = 80

_TASKS_PER_BUNDLE = 256


def group_by_salted_keys(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` plus a salt derived from the partition ID, so no single task merges every sketch."""
    return rows.withColumn(
        "bundle", floor(spark_partition_id() / _TASKS_PER_BUNDLE)
    ).groupBy(*keys, "bundle")


def distinct_sketch(name: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch, hashing first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64(name), _REGISTER_BITS)


def quantile_sketch(name: str) -> Column:
    """Aggregate an integer column into a KLL quantile sketch."""
    return kll_sketch_agg_bigint(name, _QUANTILE_SKETCH_SIZE)


def merged_quantiles(sketches: str, probabilities: Sequence[float]) -> Column:
    """Merge `quantile_sketch` results and return approximate quantiles, or null if there are no sketches."""
    merged_sketch = kll_merge_agg_bigint(sketches, _QUANTILE_SKETCH_SIZE)
    return when(
        count(sketches) > 0,
        kll_sketch_get_quantile_bigint(merged_sketch, lit(list(probabilities))),
    )


def frequency_sketch(value: Column, min_support: float) -> Column:
    """Aggregate values into a frequent-items sketch with error below `min_support / 20` of the row count."""
    return call_function(
        "approx_top_k_accumulate",
        value,
        lit(math.ceil(_TRACKED_ITEMS_FACTOR / min_support)),
    )


def merged_frequencies(sketches: str, min_support: float) -> Column:
    """Merge `frequency_sketch` results into `(item, count)` pairs that include every value meeting `min_support`."""
    merged_sketch = call_function(
        "approx_top_k_combine",
        col(sketches),
        lit(math.ceil(_TRACKED_ITEMS_FACTOR / min_support)),
    )
    return call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(1 / min_support))
    )
