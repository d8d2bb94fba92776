"""Read and write text files as DataFrames with one `line` per row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    unix_millis,
    when,
)

from scoreloom.functions.clock import utc_date

_BYTE_ORDER_MARK = "\ufeff"
_ROW_IDS_PER_PARTITION = 1 << 33


def _line_columns() -> list[Column]:
    return [col("value").alias("line"), col("_metadata.file_path").alias("source_file")]


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str = "\n"
) -> DataFrame:
    """Read the files, directories or globs in `paths` as `(line, source_file)`, decompressing as needed."""
    return spark.read.text(
        [paths] if isinstance(paths, str) else list(paths), lineSep=line_sep
    ).select(_line_columns())


def read_lines_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from `input_dir`, adding each file's UTC modification date as `batch_date`."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    batch_date = utc_date(unix_millis("_metadata.file_modification_time")).alias(
        "batch_date"
    )
    return reader.text(input_dir, lineSep="\n").select(*_line_columns(), batch_date)


def lines_from_list(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a `(line, source_file)` DataFrame from in-memory lines, to try a job without input files."""
    return spark.createDataFrame(
        [(line, "inline") for line in lines], "line string, source_file string"
    )


def write_lines(df: DataFrame, line_col: Column, folder: str) -> None:
    """Write exactly one line per row to the new directory `folder`, with one file per task.

    Nulls become empty lines and embedded line breaks become spaces. Readers treat a U+FEFF at
    the start of a file as a byte order mark (BOM), so if a file's first line starts with that
    character, an extra BOM is prepended to preserve it.
    """
    text = coalesce(line_col, lit(""))
    for line_break in "\r\n":
        text = replace(text, lit(line_break), lit(" "))
    is_first_line = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    lines_df = df.select(text.alias("text"), is_first_line.alias("opens_file"))
    needs_bom = lines_df.opens_file & lines_df.text.startswith(_BYTE_ORDER_MARK)
    output_line = when(
        needs_bom, concat(lit(_BYTE_ORDER_MARK), lines_df.text)
    ).otherwise(lines_df.text)
    lines_df.select(output_line).write.option("maxRecordsPerFile", 0).text(folder)
