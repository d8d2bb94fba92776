"""Size-checked broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_FIELD = 16


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether flat `rows` measure at most `MAX_BROADCAST_BYTES`. This runs a job over them."""
    texts = (
        coalesce(octet_length(name), lit(0))
        for name, kind in rows.dtypes
        if kind == "string"
    )
    row_bytes = sum(texts, lit(_BYTES_PER_FIELD * len(rows.columns)).cast("bigint"))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark `rows`, which should be cheap to compute, for broadcasting if they are small.

    A larger side is marked for a sort-merge join, in which adaptive execution splits the
    partitions of hot keys.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows.hint("merge")
