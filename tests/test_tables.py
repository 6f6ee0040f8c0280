"""Tests for versioned tables and the shared workspace."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from custview import filesystem, workspace
from custview.sinks import tables
from custview.sinks.tables import (
    InsertOnlyTable,
    KeyedTable,
    PartitionedTable,
    SharedLog,
    Table,
)
from tests.support import assert_rows_equal, create_df

KEY_VALUE_SCHEMA = "key bigint, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, KEY_VALUE_SCHEMA, rows)


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert Table(spark, f"{tmp_path}/t", KEY_VALUE_SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/t").read()


def test_replace_preserves_reader_snapshots_and_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, "old")))
    snapshot_df = table.read()

    table.replace(pairs((2, "new")))

    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(2, "new")])
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, "good")))
    failing_df = spark.range(100).select(
        F.col("id").alias("key"),
        F.when(F.col("id") == 99, F.raise_error("lost")).cast("string").alias("value"),
    )

    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)

    assert_rows_equal(table.read(), [(1, "good")])


def test_stale_write_does_not_overwrite_newer_version(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    with table.new_version(full=True) as path:
        pairs((1, "older")).write.parquet(path)
        table.replace(pairs((1, "newer")))
    assert_rows_equal(table.read(), [(1, "newer")])


def test_retried_load_replaces_previous_attempt(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, "a")), "first")
    table.append(pairs((2, "attempt")), "second")
    table.append(pairs((2, "retry")), "second")

    assert_rows_equal(table.read(), [(1, "a"), (2, "retry")])
    assert_rows_equal(table.read_without("second"), [(1, "a")])


def test_history_marks_only_superseded_versions_as_replaced(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, "old")))
    table.replace(pairs((1, "new")))
    table.append(pairs((2, "attempt")), "second")
    table.append(pairs((2, "retry")), "second")

    with table.appending(pairs((3, "under way"))):
        states = [state for state, _version in table.history()]

    assert states == ["replaced", "current", "replaced", "current", "unfinished"]


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_VERSIONS", 3)
    expected = {}
    for step in range(6):
        changes = {step: "new", step // 2: None if step % 2 else f"changed {step}"}
        expected |= changes
        KeyedTable(spark, str(tmp_path), ["key"]).upsert(pairs(*changes.items()))

        table = KeyedTable(spark, str(tmp_path), ["key"])
        assert_rows_equal(table.read(), expected.items())
        assert len(table.versions()) <= 3


def test_compaction_limits_write_amplification(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    oldest_per_compaction = []
    monkeypatch.setattr(tables, "COMPACT_AFTER_VERSIONS", 6)
    monkeypatch.setattr(
        table, "_write", lambda df, path: Path(path).mkdir(exist_ok=True)
    )
    monkeypatch.setattr(
        table, "_content", lambda versions: oldest_per_compaction.append(versions[0])
    )
    for _ in range(64):
        table.append(None)
        table.compact()

    assert len(table.versions()) < tables.COMPACT_AFTER_VERSIONS
    assert (
        len(oldest_per_compaction) >= 12
        and sum(version.since <= 2 for version in oldest_per_compaction) <= 4
    )


def test_version_lookup_lists_directory_once(spark, tmp_path, pairs, monkeypatch):
    table = Table(spark, str(tmp_path))
    calls = []
    original_locate = filesystem.locate
    for key in range(3):
        table.append(pairs((key, "a")))
    monkeypatch.setattr(
        filesystem,
        "locate",
        lambda session, path: calls.append(path) or original_locate(session, path),
    )

    assert len(table.versions()) == 3 and calls == [table.path]


def test_shared_log_preserves_row_written_during_concurrent_compaction(
    spark, tmp_path, pairs, monkeypatch
):
    slow_writer = SharedLog(spark, str(tmp_path))
    other_writer = SharedLog(spark, str(tmp_path))
    original_write = slow_writer._write

    def write_with_concurrent_compaction(df, path):
        monkeypatch.setattr(slow_writer, "_write", original_write)
        original_write(df, path)
        for key in range(3):
            other_writer.add(pairs((key, "other")))

    monkeypatch.setattr(tables, "COMPACT_AFTER_VERSIONS", 2)
    other_writer.add(pairs((0, "other")))
    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_compaction)
    slow_writer.add(pairs((9, "slow")))

    assert_rows_equal(
        other_writer.read(), [(0, "other"), (1, "other"), (2, "other"), (9, "slow")]
    )


def test_dynamic_partition_overwrite_and_partition_pruning(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.replace_partitions(pairs((1, "a"), (2, "b"), (2, "c")))
    table.replace_partitions(pairs((2, "d"), (3, "e")))

    assert_rows_equal(table.read(), [(1, "a"), (2, "d"), (3, "e")])
    for file in Path(table.partitions()["1"]).glob("*.parquet"):
        file.write_bytes(b"damaged for the test")
    assert_rows_equal(table.read().where("key = 3"), [(3, "e")])


def test_insert_only_table_keeps_first_row_per_key(spark, tmp_path, pairs):
    InsertOnlyTable(spark, str(tmp_path), ["value"]).insert_new(pairs((1, "a")))
    table = InsertOnlyTable(spark, str(tmp_path), ["value"])

    assert_rows_equal(table.insert_new(pairs((3, "a"), (2, "b"))), [(2, "b")])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_staging_area_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, pairs
):
    retained_df = workspace.stage(pairs((1, "kept")))
    with workspace.StagingArea(spark) as staging_area:
        staged_file = Path(
            staging_area.stage(pairs((2, "gone")))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert (
            staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and staged_file.exists()
        )

    assert not staged_file.exists()
    assert_rows_equal(retained_df, [(1, "kept")])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
