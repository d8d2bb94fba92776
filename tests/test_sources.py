import gzip
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from scoreloom.sources import store as store_module
from scoreloom.sources.files import FileSystem
from scoreloom.sources.scratch import Scratch, get_shared_dir
from scoreloom.sources.store import Store, Table
from scoreloom.sources.text import lines_from_list, read_lines, write_lines
from tests.compare import as_multiset

LOG_TABLE = Table("log", "name string, points bigint, week bigint", partition="week")
TOTALS_TABLE = Table("totals", LOG_TABLE.schema, key=("week", "name"), partition="week")


def create_log_df(spark, *rows):
    return spark.createDataFrame(list(rows), LOG_TABLE.schema).coalesce(1)


@pytest.mark.parametrize("files", [1, 4])
def test_lines_round_trip_unchanged(spark, tmp_path, files):
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}a"] * 5 + [
        "",
        " b ",
        '"c",',
        "d\x85e\N{LINE SEPARATOR}",
        "f" * 100_000,
    ]
    write_lines(
        lines_from_list(spark, lines).coalesce(files),
        col("line"),
        str(tmp_path / "out"),
    )
    assert as_multiset(
        read_lines(spark, str(tmp_path / "out")).select("line")
    ) == as_multiset(zip(lines))


def test_every_row_is_written_as_exactly_one_line(spark, tmp_path):
    write_lines(
        lines_from_list(spark, [None, "a\r\nb"]), col("line"), str(tmp_path / "out")
    )
    assert as_multiset(
        read_lines(spark, str(tmp_path / "out")).select("line")
    ) == as_multiset([("",), ("a  b",)])


def test_read_lines_tracks_source_file_for_globs_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\rline\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"two\nthree"))
    lines = read_lines(spark, [f"{tmp_path}/*.log", f"{tmp_path}/b.log.gz"]).collect()
    filename_by_line = {row.line: Path(row.source_file).name for row in lines}
    assert filename_by_line == {
        "one\rline": "a.log",
        "two": "b.log.gz",
        "three": "b.log.gz",
    }


def test_scratch_dir_is_created_under_shared_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.folder.startswith(get_shared_dir(spark))
        assert scratch.keep(spark.range(3)).count() == 3
    assert not FileSystem(spark, scratch.folder).exists(scratch.folder)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_remove_temporary_preserves_externally_created_directory(spark, tmp_path):
    FileSystem(spark, str(tmp_path)).remove_temporary(str(tmp_path))
    assert tmp_path.exists()


def test_failed_commit_leaves_store_unchanged(spark, store):
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.append(LOG_TABLE, create_log_df(spark, ("lost", 1, 1)))
        commit.progress["step"] = 1
        raise InterruptedError
    for reader in (store, Store(spark, store.root)):
        assert (reader.read(LOG_TABLE).count(), reader.progress) == (0, {})

    with store.commit() as commit:
        commit.append(LOG_TABLE, create_log_df(spark, ("kept", 1, 1)))
    reopened_store = Store(spark, store.root)
    assert as_multiset(
        reopened_store.read(reopened_store.tables["log"])
    ) == as_multiset([("kept", 1, 1)])
    assert reopened_store.unused_paths() == [f"{store.root}/layer=1"]


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.root)
    with store.commit() as commit:
        commit.append(LOG_TABLE, create_log_df(spark, ("first", 1, 1)))
    with pytest.raises(FileExistsError), stale_store.commit() as commit:
        commit.append(LOG_TABLE, create_log_df(spark, ("second", 1, 1)))
    assert as_multiset(Store(spark, store.root).read(LOG_TABLE)) == as_multiset(
        [("first", 1, 1)]
    )


def test_conflicting_table_definitions_are_rejected(spark, store):
    with pytest.raises(ValueError, match="different table"), store.commit() as commit:
        commit.append(LOG_TABLE, create_log_df(spark, ("a", 1, 1)))
        commit.append(Table("log", "name string"), create_log_df(spark, ("a", 1, 1)))


@pytest.mark.parametrize("max_layers", [1, 2, 12])
def test_compaction_preserves_upserts_and_deletes(
    spark, store, monkeypatch, max_layers
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", max_layers)
    expected = {}
    inserts = [("a", 1, 1), ("b", 2, 1), ("a", 3, -2)]
    for changes in (
        inserts,
        [("a", 0, 1), ("b", None, 1)],
        [("c", 4, 1)],
        [("a", 5, 1)],
    ):
        with store.commit() as commit:
            commit.upsert(
                TOTALS_TABLE, create_log_df(spark, *changes), delete=col("points") == 0
            )
        expected |= {(name, week): points for name, points, week in changes}
        assert as_multiset(store.read(TOTALS_TABLE)) == as_multiset(
            (n, points, w) for (n, w), points in expected.items() if points != 0
        )
    assert len(store.folders(TOTALS_TABLE)) <= max_layers + 1


def test_compaction_skips_large_layer_without_restoring_deleted_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    with store.commit() as commit:
        commit.upsert(
            TOTALS_TABLE, create_log_df(spark, *((str(i), i, 1) for i in range(5000)))
        )
    (large_layer_dir,) = store.folders(TOTALS_TABLE)
    for change in (("1", -1, 1), ("2", 7, 1), ("2", 8, 1)):
        with store.commit() as commit:
            commit.upsert(
                TOTALS_TABLE, create_log_df(spark, change), delete=col("points") < 0
            )
    assert (store.folders(TOTALS_TABLE)[0], len(store.folders(TOTALS_TABLE))) == (
        large_layer_dir,
        2,
    )
    assert as_multiset(
        store.read(TOTALS_TABLE).filter("name IN ('1', '2', '3')")
    ) == as_multiset([("2", 8, 1), ("3", 3, 1)])


def test_lookup_prunes_partitions(spark, store):
    with store.commit() as commit:
        commit.upsert(
            TOTALS_TABLE, create_log_df(spark, ("a", 1, 1), ("b", 2, 1), ("a", 3, 2))
        )
    matched_df = store.lookup(
        TOTALS_TABLE, create_log_df(spark, ("a", 0, 1)).drop("points")
    )
    assert as_multiset(matched_df) == as_multiset([("a", 1, 1)])
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {"week=1"}


def test_partition_overwrite_preserves_reader_snapshot(spark, store):
    with store.commit() as commit:
        commit.append(
            LOG_TABLE, create_log_df(spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 3))
        )
    snapshot_df = store.read(LOG_TABLE)
    with store.commit() as commit:
        commit.replace(LOG_TABLE, create_log_df(spark, ("d", 4, 1)), partitions=[1, 2])
    assert as_multiset(store.read(LOG_TABLE)) == as_multiset([("d", 4, 1), ("c", 3, 3)])
    assert snapshot_df.count() == 3


def test_store_is_readable_without_unused_paths(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    for points in (1, 2, 3):
        with store.commit() as commit:
            commit.append(LOG_TABLE, create_log_df(spark, ("a", points, 1)))
            commit.compact(LOG_TABLE)
    unused_paths = set(store.unused_paths())
    assert len(unused_paths) == 5

    copy_dir = str(tmp_path / "copy")
    shutil.copytree(
        store.root,
        copy_dir,
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in unused_paths
        ],
    )
    assert as_multiset(
        Store(spark, copy_dir).read(LOG_TABLE).select("points")
    ) == as_multiset([(1,), (2,), (3,)])
