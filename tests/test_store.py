"""Tests for atomic publishing, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from courtside.operators.frames import create_small_dataframe
from courtside.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from courtside.sources.scratch import (
    IterationCheckpointer,
    materialize,
    passing_scratch,
    create_scratch_folder,
    get_shared_folder,
)
from courtside.sources.store import Store
from tests.support import collect_rows


def test_publish_is_atomic_and_preserves_unmodified_tables(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.publishing() as txn:
        txn.replace("a", spark.range(1))
        txn.replace("b", spark.range(2))
        assert "a" not in Store(spark, tmp_path)
    with store.publishing() as txn:
        txn.append("a", spark.range(3))

    reopened = Store(spark, tmp_path)
    assert (
        reopened.version,
        reopened.read("a").count(),
        reopened.read("b").count(),
    ) == (2, 4, 2)


def test_interrupted_job_publishes_nothing(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.publishing() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(InterruptedError), store.publishing() as txn:
        txn.replace("a", spark.range(5))
        txn.notes["done"] = True
        raise InterruptedError

    for reader in (store, Store(spark, tmp_path)):
        assert (reader.read("a").count(), reader.notes) == (1, {})


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    slow_writer = Store(spark, tmp_path)
    fast_writer = Store(spark, tmp_path)
    with fast_writer.publishing() as txn:
        txn.notes["by"] = "faster"
    with pytest.raises(FileExistsError), slow_writer.publishing() as txn:
        txn.notes["by"] = "slower"
    assert Store(spark, tmp_path).notes == {"by": "faster"}


def test_replace_deletes_no_files_and_lists_superseded_folders(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("not the store's")
    store = Store(spark, tmp_path)
    with store.publishing() as txn:
        txn.replace("a", spark.range(1))
    old_snapshot = Store(spark, tmp_path)
    with store.publishing() as txn:
        txn.replace("a", spark.range(5))
        assert store.superseded_folders() == []

    assert (old_snapshot.read("a").count(), store.read("a").count()) == (1, 5)
    assert store.superseded_folders() == old_snapshot.folders("a")
    assert (tmp_path / "mine.txt").exists()


def test_store_reopens_when_path_contains_glob_characters(spark, tmp_path):
    for name, row_count in (("league[2024]", 1), ("league2", 2), ("{a,b}*?", 3)):
        with Store(spark, tmp_path / name).publishing() as txn:
            txn.replace("a", spark.range(row_count))
    assert [
        Store(spark, tmp_path / name).read("a").count()
        for name in ("league[2024]", "{a,b}*?")
    ] == [1, 3]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="'games'"):
        Store(spark, tmp_path).read("games")


@pytest.mark.parametrize("precedence", [(), ("value",)])
def test_keyed_table_stays_correct_and_compacts_across_upserts(
    spark, tmp_path, precedence
):
    table = KeyedTable("scores", ("key",), precedence)
    store = Store(spark, tmp_path)
    expected = {}
    for batch_id in range(18):
        changes = [
            ((batch_id + offset) % 7, (5 * batch_id) % 19, batch_id % 4 == offset)
            for offset in range(3)
        ]
        with store.publishing() as txn:
            table.upsert(
                txn,
                create_small_dataframe(
                    spark, changes, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
                ),
            )
        for key, *change in changes:
            expected[key] = (
                max(change, expected.get(key, change)) if precedence else change
            )
        if batch_id in (0, 6, 7, 8, 17):
            active_values = {
                key: value
                for key, (value, is_deleted) in expected.items()
                if not is_deleted
            }
            assert dict(collect_rows(table.read(store))) == active_values
    assert len(store.folders("scores")) == 4


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        Path(file.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for file in files
    } == {True}


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with passing_scratch():
        scoped_dir = Path(create_scratch_folder(spark))
        assert scoped_dir.exists()
    assert (outer_dir.exists(), scoped_dir.exists()) == (True, False)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    df = spark.range(1)
    files = []
    for _ in range(3):
        df = checkpointer.store(df.union(df))
        files.append(Path(df.inputFiles()[0].removeprefix("file:")))
    assert (df.count(), [file.exists() for file in files]) == (8, [False, False, True])


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
