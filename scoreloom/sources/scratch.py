"""Intermediate tables materialized in the cluster's shared directory.

A result used by several steps is written once and read back. This truncates its lineage, makes it
resilient to executor loss, and gives Spark accurate size statistics for join planning.
"""

import tempfile
import uuid
from itertools import count
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.files import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch:
    """A unique temporary directory, deleted when its `with` block ends or otherwise on application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = f"{get_shared_dir(spark)}/scoreloom-{uuid.uuid4().hex}"
        self._files = FileSystem(spark, self.folder)
        self._files.make_temporary(self.folder)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove_temporary(self.folder)

    def new_path(self) -> str:
        """Return an unused path inside the scratch directory."""
        return f"{self.folder}/{next(self._numbers)}"

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `df` to the scratch directory as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` in a scratch directory that is deleted on application exit."""
    return Scratch(df.sparkSession).keep(df)
