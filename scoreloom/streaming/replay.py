"""Replay archived tables through a streaming job to rebuild its tables or test a change on historical data."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date, unix_micros

from scoreloom.operators.windows import compute_range_bounds, with_range_buckets
from scoreloom.sources.files import FileSystem
from scoreloom.sources.scratch import Scratch
from scoreloom.sources.tables import load, table_path, read_table_stream
from scoreloom.streaming.job import LiveJob

# Replay defaults: the minimum number of micro-batches and the approximate maximum input size of each.
MIN_BATCHES = 3
BATCH_BYTES = 64 << 30

# Maps each input table to its arrival time column and the function that converts it to a number.
_ARRIVAL_COLUMNS = {
    "game_lines": ("batch_date", unix_date),
    "game_events": ("received_at", unix_micros),
    "player_reviews": ("reviewed_at", unix_micros),
}


def replay(job: LiveJob, folder: str, num_batches: int | None = None) -> DataFrame:
    """Run a new `job` to completion over its input tables in `folder` and return its result.

    Tables are streamed in place if they have enough files and the job does not need ordered input. Otherwise
    rows are staged in temporary input directories by `backfill_history`. The result is the same either way.
    """
    tables, num_batches = _load_input_tables(
        job, folder
    ), num_batches or _estimate_batch_count(job, folder)
    num_files = min(len(df.inputFiles()) for df in tables.values())
    if num_files >= max(num_batches, 2) and not job.in_arrival_order:
        job.catch_up(
            *(
                read_table_stream(
                    job.spark,
                    table_path(folder, name),
                    name,
                    math.ceil(num_files / num_batches),
                )
                for name in tables
            )
        )
    else:
        with Scratch(job.spark) as scratch:
            backfill_history(
                job, folder, [scratch.new_path() for _ in tables], num_batches
            )
    job.finish()
    return job.result()


def backfill_history(
    job: LiveJob, folder: str, input_dirs: Sequence[str], num_batches: int | None = None
) -> None:
    """Backfill a new `job` from the tables in `folder` so it can continue streaming from `input_dirs`.

    Each table is written once, range-partitioned by the arrival times that split the first table into
    about `num_batches` equal batches. A single query processes them all: each batch is moved into the
    input directories once the previous micro-batch has finished.
    """
    tables = _load_input_tables(job, folder)
    input_dir_by_table = dict(zip(job.inputs, input_dirs, strict=True))
    bounds = compute_range_bounds(
        tables[job.inputs[0]],
        _numeric_arrival_time(job.inputs[0]),
        num_batches or _estimate_batch_count(job, folder),
    )
    pending_moves: dict[int, list[Callable[[], None]]] = defaultdict(list)

    def publish_next_batch() -> None:
        for move in pending_moves.pop(min(pending_moves)) if pending_moves else ():
            move()

    with ExitStack() as cleanup:
        for name, input_dir in input_dir_by_table.items():
            fs, prefix = FileSystem(job.spark, input_dir), f"history-{uuid.uuid4().hex}"
            fs.make_temporary(staging_dir := f"{input_dir}/_{prefix}")
            cleanup.callback(fs.remove_temporary, staging_dir)
            with_range_buckets(
                tables[name], _numeric_arrival_time(name), bounds
            ).write.parquet(staging_dir, mode="append", partitionBy="slice")
            for partition in fs.names(staging_dir):
                index = int(partition.removeprefix("slice="))
                pending_moves[index].append(
                    partial(
                        fs.rename,
                        f"{staging_dir}/{partition}",
                        f"{input_dir}/{prefix}-{index}",
                    )
                )

        publish_next_batch()
        streams = (
            read_table_stream(job.spark, input_dir, name)
            for name, input_dir in input_dir_by_table.items()
        )
        query = job.start(*streams, every="0 seconds", after_batch=publish_next_batch)
        cleanup.callback(query.stop)
        query.processAllAvailable()


def _load_input_tables(job: LiveJob, folder: str) -> dict[str, DataFrame]:
    if "batch_id" in job.store.progress:
        raise ValueError(
            f"a replay needs a new store, but {job.store.root} has taken in input already"
        )
    return {name: load(job.spark, folder, name) for name in job.inputs}


def _estimate_batch_count(job: LiveJob, folder: str) -> int:
    size_bytes = FileSystem(job.spark, folder).size(table_path(folder, job.inputs[0]))
    return max(MIN_BATCHES, math.ceil(size_bytes / BATCH_BYTES))


def _numeric_arrival_time(table_name: str) -> Column:
    column, to_number = _ARRIVAL_COLUMNS[table_name]
    return to_number(column)
