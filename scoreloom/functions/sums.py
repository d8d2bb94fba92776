"""Exact sums of 64-bit scores.

Whether a 64-bit sum overflows depends on aggregation order. Scores are therefore summed as
wide integers (`decimal(38,0)`), and only the final total must fit in 64 bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error

WIDE_INTEGER = "decimal(38,0)"
LEAST_TOTAL = -(1 << 63)
GREATEST_TOTAL = (1 << 63) - 1


def to_wide_integer(value: Column | str) -> Column:
    """Cast `value` to a wide integer so that intermediate results can exceed 64 bits."""
    return (col(value) if isinstance(value, str) else value).cast(WIDE_INTEGER)


def wide_sum(score: Column | str) -> Column:
    """Sum scores as wide integers, for subtotals that will be aggregated further."""
    return F.sum(to_wide_integer(score))


def finalize_sum(value: Column) -> Column:
    """Cast a wide sum to bigint, treating null as 0 and failing the job on overflow."""
    overflow_error = raise_error("a score total does not fit a 64-bit integer")
    return coalesce(coalesce(value, lit(0)).try_cast("bigint"), overflow_error)


def finalize_sum_columns(df: DataFrame) -> DataFrame:
    """Apply `finalize_sum` to every wide integer column. Running totals are stored wide and finalized on read."""
    return df.withColumns(
        {
            name: finalize_sum(col(name))
            for name, dtype in df.dtypes
            if dtype == WIDE_INTEGER
        }
    )


def plus(left: Column, right: Column) -> Column:
    """Add two scores or subtotals as wide integers. If one is null, return the other."""
    return coalesce(to_wide_integer(left) + right, left, right)


def added(left: Column, right: Column) -> Column:
    """Add two scores or subtotals with `plus` and finalize the result as a bigint."""
    return finalize_sum(plus(left, right))


def total(score: Column | str) -> Column:
    """Sum a score column and finalize the result as a bigint."""
    return finalize_sum(wide_sum(score))
