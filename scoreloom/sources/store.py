"""Parquet result tables with atomic multi-table commits.

The incremental jobs need row updates and atomic writes, and plain Parquet directories support
neither. Spark therefore writes each change to a new directory, called a layer, and each commit
writes a small JSON manifest that lists the active layers and records the job's progress:

    <root>/layer=7/table=user_totals/part-*.parquet
    <root>/_commits/0000000003.json

A run that stops before the manifest is in place has no visible effect. Files are never overwritten
or deleted, so readers keep a consistent snapshot. A store supports one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when
from pyspark.sql.types import StructType

from scoreloom.sources.files import FileSystem
from scoreloom.sources.publish import checked_output

# A partition is compacted when it has more layers than this.
MAX_LAYERS = 12
# Maximum number of values a lookup pushes down to the Parquet reader as an IN filter.
MAX_LOOKUP_VALUES = 256
# Rows per Parquet page in a sorted table. A page is the smallest unit a lookup reads from a file.
PAGE_ROWS = 512

# Maps each partition value of a table, as a string, to its layer numbers.
Layers = dict[str, list[int]]

_UNPARTITIONED = ""
_NOT_DELETED = "deleted IS NOT TRUE"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    If `key` is set, a newer row replaces an older row with the same key. `partition` names a
    non-null, low-cardinality column, such as a date or week number; in a keyed table it must be
    part of the key. Files are sorted by the non-null column `order`, so lookups on that column
    can skip pages that cannot match.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    order: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        """The number of commits up to and including this snapshot."""
        return self._manifest["version"]

    @property
    def progress(self) -> dict:
        """Job-defined JSON progress metadata, saved with every commit."""
        return self._manifest["progress"]

    @property
    def tables(self) -> dict[str, Table]:
        """The tables that have been written, by name."""
        definitions = self._manifest["tables"].items()
        return {
            name: Table(name, schema, tuple(key), *layout)
            for name, (schema, key, *layout) in definitions
        }

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows of a table, optionally limited to the given partition values."""
        layers = self._layers(table, partitions)
        return self._current(table, layers, self._scan(table, layers))

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, which must be cheap to read and contain only key columns.

        Partitions or pages are pruned if `keys_df` includes the partition or sort column. Unmatched
        keys are filtered out before deduplication.
        """
        layers, predicate = self._touched(table, keys_df)
        rows = (
            self._scan(table, layers)
            .filter(predicate)
            .join(keys_df.distinct(), keys_df.columns, "left_semi")
        )
        return self._current(table, layers, rows)

    def with_stored(self, table: Table, rows: DataFrame, few: bool = True) -> DataFrame:
        """Add each key's stored values to `rows` (one row per key) as `stored_<name>`, null for new keys.

        Stored versions and incoming rows are combined in a single shuffle. Set `few` when `rows` is
        small relative to the table, to filter out unmatched keys before the shuffle.
        """
        layers, predicate = self._touched(table, rows)
        stored_df = self._scan(table, layers).filter(predicate)
        if few:
            stored_df = stored_df.join(
                rows.select(*table.key), list(table.key), "left_semi"
            )
        stored_exprs = (
            f"if(deleted, NULL, {name}) AS stored_{name}" for name in table.values
        )
        union_df = stored_df.selectExpr(*table.key, "layer", *stored_exprs).unionByName(
            rows, allowMissingColumns=True
        )
        merged_df = union_df.groupBy(*table.key).agg(
            expr("bool_or(layer IS NULL) AS is_given"),
            *(expr(f"max({name}) AS {name}") for name in table.values),
            *(
                expr(f"max_by(stored_{name}, layer) AS stored_{name}")
                for name in table.values
            ),
        )
        return merged_df.filter("is_given").drop("is_given")

    def partitions(self, table: Table) -> list[str]:
        """List the values of the partitions that have been written to, as strings."""
        return sorted(self._layers(table))

    def folders(self, table: Table, partitions: Iterable | None = None) -> list[str]:
        """List a table's data directories, optionally limited to the given partition values."""
        return self._folders(table, self._layers(table, partitions))

    def _layers(self, table: Table, partitions: Iterable | None = None) -> Layers:
        layers = self._manifest["layers"].get(table.name, {})
        if partitions is None:
            return dict(layers)
        return {
            value: layers[value] for value in map(str, partitions) if value in layers
        }

    def _touched(self, table: Table, rows: DataFrame) -> tuple[Layers, Column]:
        """Return the layers that may contain matches for `rows`, and a pushdown predicate for scanning them."""
        layers = self._layers(table)
        match_all = lit(True)
        partition_col, sort_col = (
            name if name in rows.columns else None
            for name in (table.partition, table.order)
        )
        if not layers or not (partition_col or sort_col):
            return layers, match_all
        pairs_df = rows.selectExpr(
            f"{partition_col or 0} AS part", f"{sort_col or 0} AS value"
        )
        pairs = pairs_df.distinct().limit(MAX_LOOKUP_VALUES + 1).collect()
        within_limit = len(pairs) <= MAX_LOOKUP_VALUES
        if not within_limit:
            # For a large lookup, partition pruning justifies a second pass; a range filter alone does not.
            if not partition_col:
                return layers, match_all
            pairs = (
                pairs_df.groupBy("part")
                .agg(explode(array(F.min("value"), F.max("value"))))
                .collect()
            )
        if partition_col:
            layers = self._layers(table, {partition for partition, _ in pairs})
        if not sort_col:
            return layers, match_all
        keys = {value for _, value in pairs}
        return layers, (
            col(sort_col).isin(keys)
            if within_limit
            else col(sort_col).between(min(keys), max(keys))
        )

    def _folders(self, table: Table, layers: Layers) -> list[str]:
        return [
            f"{self.root}/layer={layer_id}/table={table.name}"
            + (f"/{table.partition}={value}" if value else "")
            for value, layer_ids in layers.items()
            for layer_id in layer_ids
        ]

    def _scan(self, table: Table, layers: Layers) -> DataFrame:
        """Read all row versions in `layers`, including their `layer` number and `deleted` tombstone flag."""
        reader = self.spark.read.schema(
            f"{table.schema}, deleted boolean, layer bigint"
        )
        if not layers:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.root).parquet(
            *self._folders(table, layers)
        )

    def _latest(self, table: Table, layers: Layers, rows: DataFrame) -> DataFrame:
        """Deduplicate the rows from a `_scan` of `layers`, keeping the latest version of each key."""
        if table.key and any(len(layer_ids) > 1 for layer_ids in layers.values()):
            latest_exprs = (
                expr(f"max_by({name}, layer) AS {name}")
                for name in (*table.values, "deleted")
            )
            return rows.groupBy(*table.key).agg(*latest_exprs)
        return rows

    def _current(self, table: Table, layers: Layers, rows: DataFrame) -> DataFrame:
        rows = self._latest(table, layers, rows)
        return (rows.filter(_NOT_DELETED) if table.key else rows).selectExpr(
            *table.columns
        )


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which become visible in the store only on commit."""

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored."""
        return self._write(
            [table], rows.selectExpr(*_storage_select_exprs(table))
        ).read(table)

    def replace(
        self, table: Table, rows: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Overwrite the table or the given partitions with `rows`, and return the rows as stored."""
        self.clear(table, partitions)
        return self.append(table, rows)

    def clear(self, table: Table, partitions: Iterable | None = None) -> None:
        """Truncate a table or the given partitions. Data files are retained for readers of older snapshots."""
        for value in self._layers(table, partitions):
            del self._manifest["layers"][table.name][value]

    def upsert(
        self, table: Table, rows: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Insert or update one row per key, or delete the key where `delete` is true.

        Returns the input rows as stored. Only these rows are written, unless a partition needs compaction.
        """
        changes_df = rows.withColumn(
            "deleted", lit(False) if delete is None else delete
        )
        new_layer = self._write(
            [table], changes_df.selectExpr(*_storage_select_exprs(table), "deleted")
        )
        self.compact(table)
        return self._scan(table, new_layer._layers(table)).selectExpr(*table.columns)

    def compact(self, table: Table) -> None:
        """Once any partition exceeds `MAX_LAYERS` layers, compact all partitions above half that limit.

        Base layers larger than all newer layers combined are skipped, which limits write
        amplification when a large table receives many small changes.
        """
        layers = self._layers(table)
        if all(len(ids) <= MAX_LAYERS for ids in layers.values()):
            return
        candidates = {
            value: ids for value, ids in layers.items() if 2 * len(ids) > MAX_LAYERS
        }
        base_layers = {value: self._settled(table, value) for value in candidates}
        layers_to_merge = {
            value: ids[len(base_layers[value]) :] for value, ids in candidates.items()
        }
        rows = repartition_for_write(
            self._latest(table, layers_to_merge, self._scan(table, layers_to_merge)),
            table,
        )
        if not any(base_layers.values()):
            rows = rows.filter(_NOT_DELETED)
        self.clear(table, candidates)
        self._manifest["layers"][table.name] |= {
            value: ids for value, ids in base_layers.items() if ids
        }
        self._write([table], rows.selectExpr(*_storage_select_exprs(table), "deleted"))

    def route(
        self,
        rows: DataFrame,
        targets: dict[Table, Column],
        replacing: Sequence[Table] = (),
    ) -> Snapshot:
        """Append each row to the first table whose condition it matches, in one pass, and return the new layer.

        The tables must share partition and sort columns, and every row must match a condition. Each
        partition present in `rows` is first cleared in the tables listed in `replacing`.
        """

        def null_unless_declared(name: str) -> Column:
            table_names = [table.name for table in targets if name in table.columns]
            return when(col("table").isin(table_names), col(name)).alias(name)

        target_table = coalesce(
            *(when(condition, table.name) for table, condition in targets.items())
        )
        columns = dict.fromkeys(name for table in targets for name in table.columns)
        routed_df = rows.withColumn("table", target_table).select(
            "table", *map(null_unless_declared, columns)
        )
        return self._write(list(targets), routed_df, replacing)

    def _settled(self, table: Table, partition_value: str) -> list[int]:
        """Return a partition's base layers: its oldest layers, each larger than all newer ones combined."""
        layer_ids = self._layers(table)[partition_value]
        fs = FileSystem(self.spark, self.root)
        sizes = [
            fs.size(folder)
            for folder in self._folders(table, {partition_value: layer_ids})
        ]
        count = 0
        while count < MAX_LAYERS // 2 and sizes[count] > sum(sizes[count + 1 :]):
            count += 1
        return layer_ids[:count]

    def _write(
        self, tables: Sequence[Table], rows: DataFrame, replacing: Sequence[Table] = ()
    ) -> Snapshot:
        """Write `rows` to a new layer, partitioned by their `table` column; return a snapshot of only that layer."""
        for table in tables:
            if self.tables.get(table.name, table) != table:
                raise ValueError(
                    f"{self.root} already holds a different table called {table.name}"
                )
            self._manifest["tables"][table.name] = [
                table.schema,
                table.key,
                table.partition,
                table.order,
            ]

        fs = FileSystem(self.spark, self.root)
        layer_id = self._manifest["last_layer"] + 1
        while fs.exists(layer_dir := f"{self.root}/layer={layer_id}"):
            layer_id += 1
        self._manifest["last_layer"] = layer_id
        ((partition_col, sort_col),) = {
            (table.partition, table.order) for table in tables
        }
        partition_by = ["table", partition_col] if partition_col else ["table"]
        writer = rows.write
        if sort_col:
            writer = rows.sortWithinPartitions(*partition_by, sort_col).write.option(
                "parquet.page.row.count.limit", PAGE_ROWS
            )
        writer.parquet(layer_dir, partitionBy=partition_by)

        def list_partition_values(parent_dir: str) -> list[str]:
            return [name.partition("=")[2] for name in fs.names(parent_dir)]

        new_layers = {}
        for name in list_partition_values(layer_dir):
            values = (
                list_partition_values(f"{layer_dir}/table={name}")
                if partition_col
                else [_UNPARTITIONED]
            )
            new_layers[name] = {value: [layer_id] for value in values}
            for table in replacing:
                self.clear(table, values)
        for name, layers in new_layers.items():
            for value in layers:
                self._manifest["layers"].setdefault(name, {}).setdefault(
                    value, []
                ).append(layer_id)
        return Snapshot(self.spark, self.root, self._manifest | {"layers": new_layers})


class Store(Snapshot):
    """The tables under `root` as of the latest commit. A missing directory is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        root = checked_output(root)
        self._files = FileSystem(spark, root)
        self._log = f"{root}/_commits"
        manifest = {
            "version": 0,
            "last_layer": 0,
            "tables": {},
            "layers": {},
            "progress": {},
        }
        if commit_files := self._files.names(self._log):
            manifest = json.loads(
                self._files.read_text(f"{self._log}/{commit_files[-1]}")
            )
        super().__init__(spark, root, manifest)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction that commits atomically when the block exits without an error.

        Raises `FileExistsError` if another writer has committed since this store was opened.
        """
        manifest = copy.deepcopy(self._manifest) | {"version": self.version + 1}
        yield Commit(self.spark, self.root, manifest)
        temp_path = f"{self._log}/_draft-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.rename(
            temp_path, f"{self._log}/{_commit_filename(manifest['version'])}"
        )
        self._manifest = manifest

    def unused_paths(self) -> list[str]:
        """List old commit files and unreferenced data directories, which can be deleted once no reader needs them."""
        active_dirs = {
            folder for table in self.tables.values() for folder in self.folders(table)
        }
        ancestor_dirs = {
            folder.rsplit("/", depth)[0] for folder in active_dirs for depth in (1, 2)
        }

        def find_unused(folder: str) -> list[str]:
            if folder in ancestor_dirs:
                return [
                    path
                    for name in self._files.names(folder)
                    for path in find_unused(f"{folder}/{name}")
                ]
            return [] if folder in active_dirs else [folder]

        # Skip layers after `last_layer`: they may belong to a commit that is still in progress.
        layers = (
            name for name in self._files.names(self.root) if name.startswith("layer=")
        )
        candidates = (
            name
            for name in layers
            if int(name.removeprefix("layer=")) <= self._manifest["last_layer"]
        )
        old_commits = [
            f"{self._log}/{name}"
            for name in self._files.names(self._log)
            if name < _commit_filename(self.version)
        ]
        return old_commits + [
            path for name in candidates for path in find_unused(f"{self.root}/{name}")
        ]


def repartition_for_write(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance `rows` so that each partition of `table` is written by only as many tasks as its size requires."""
    return (
        rows.hint("rebalance", table.partition)
        if table.partition
        else rows.hint("rebalance")
    )


def partition_values(rows: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a date or week column. Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _storage_select_exprs(table: Table) -> list[str]:
    return [
        f"'{table.name}' AS table",
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()),
    ]
