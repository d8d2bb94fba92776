"""All-or-nothing publishing of output through a staging directory."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from scoreloom.sources.files import FileSystem


def checked_output(path: str) -> str:
    """Return `path` without trailing slashes, raising `ValueError` if it is empty."""
    if not path or not path.strip().rstrip("/"):
        raise ValueError("an output path is required")
    return path.rstrip("/")


@contextmanager
def publishing(spark: SparkSession, output_path: str) -> Iterator[str]:
    """Yield a hidden staging directory that is renamed to `output_path` on success and deleted on failure.

    Raises before entering the block if `output_path` is blank or already exists. Directory renames are not
    atomic on object stores, so readers there should wait for the `_SUCCESS` marker, which is written last.
    """
    output_path = checked_output(output_path)
    fs = FileSystem(spark, output_path)
    if fs.exists(output_path):
        raise FileExistsError(f"{output_path} exists already")
    staging_dir = posixpath.join(
        posixpath.dirname(output_path), f"_staging-{uuid.uuid4().hex}"
    )
    fs.make_temporary(staging_dir)
    try:
        yield staging_dir
        fs.rename(staging_dir, output_path)
        fs.write_text(f"{output_path}/_SUCCESS", "")
    finally:
        fs.remove_temporary(staging_dir)
