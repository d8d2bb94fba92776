"""Synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(5, len(_VOCABULARY) + 5)]


def words(seed: int, count: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution that approximates natural language."""
    return random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=count)


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so Spark can read it without Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names.split()))
