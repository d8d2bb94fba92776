"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# `F.aggregate` copies the accumulator at every step, so long arrays are aggregated in chunks.
_CHUNK_SIZE = 256


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix `candidate` with underscores until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def apply_text_udf(
    func: Callable[[bytes], Any], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each text value, treating null as an empty string."""
    return apply_batch_udf(lambda texts: map(func, texts), return_type, text)


def apply_batch_udf(
    func: Callable[[Iterator[bytes]], Iterator], return_type: str, text: Column | str
) -> Column:
    """Like `apply_text_udf`, but `func` takes the texts of an Arrow batch and yields one result per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(func(value.as_py() for value in batch)), arrow_type)

    return process_batches(text_or_empty(text).cast("binary"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for each element of an array."""
    return transform(array(value), func)[0]


def chunk_array(values: Column) -> Column:
    """Split an array into consecutive chunks; the last may be empty. `values` should be cheap to re-evaluate."""
    offsets = sequence(lit(0), size(values), lit(_CHUNK_SIZE))
    return transform(offsets, lambda offset: F.slice(values, offset + 1, _CHUNK_SIZE))


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, with a leading 0."""

    def add_number(acc: Column, number: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + number))

    def add_chunk(acc: Column, chunk: Column) -> Column:
        chunk_sums = aggregate(chunk, array(element_at(acc, -1)), add_number)
        return concat(acc, F.slice(chunk_sums, 2, _CHUNK_SIZE))

    return bind_once(
        numbers, lambda values: aggregate(chunk_array(values), array(lit(0)), add_chunk)
    )
