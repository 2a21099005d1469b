"""Tests for the versioned table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillstar.errors import ConcurrentWrite, InputError
from tillstar.frames import create_small_df
from tillstar.schemas import INT, TEXT, schema
from tillstar.session import run_concurrently
from tillstar.sources import scratch
from tillstar.sources import store as store_module

COLUMNS = schema(key=TEXT, value=INT)


def test_changes_become_visible_atomically_on_publish(spark, store):
    first_snapshot = store.publish(a=spark.range(1))
    txn = store.begin()
    txn.append("a", spark.range(1, 3))
    txn.replace("b", spark.range(5))
    assert txn.read("a").count() == 3
    assert store.read("a").count() == 1
    with pytest.raises(InputError, match="No table b"):
        store.read("b")
    txn.publish()
    assert (store.read("a").count(), store.read("b").count()) == (3, 5)
    assert store.snapshot(first_snapshot.version).read("a").count() == 1


def test_failed_write_does_not_publish_or_delete_data(spark, store):
    store.publish(a=spark.range(1))
    with pytest.raises(Exception, match="broken"):
        store.publish(
            a=spark.range(9), b=spark.range(1).filter(F.raise_error("broken").isNull())
        )
    assert store.read("a").count() == 1
    [orphan_folder] = store.unused_folders()
    assert spark.read.parquet(orphan_folder).count() == 9


def test_concurrent_write_rejects_stale_transaction(spark, store):
    stale_txn = store.begin()
    stale_txn.replace("a", spark.range(1))
    store.publish(a=spark.range(2))
    with pytest.raises(ConcurrentWrite):
        stale_txn.publish()
    assert store.read("a").count() == 2


def test_empty_transaction_returns_latest_version_without_incrementing(store):
    for version in range(1, 20):
        txn = store.begin()
        txn.notes["run"] = version
        txn.publish()
        assert store.begin().publish().version == version


def test_upserts_keep_latest_row_per_key_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {"d": 4},
        {"a": 5},
    ):
        txn = store.begin()
        txn.create("t", COLUMNS, ["key"])
        upserted_df = txn.upsert("t", create_small_df(spark, changes.items(), COLUMNS))
        assert upserted_df.count() == len(changes)
        expected |= changes
        assert rows(txn.publish().read("t")) == sorted(expected.items())
    assert len(store.snapshot().tables["t"].upserts) == 1


def test_scratch_uses_shared_folder_and_is_cleaned_up_on_scope_exit(
    spark, tmp_path, settings
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "other-job").mkdir()
    unscoped_folder = Path(scratch.create_scratch_folder(spark, "test"))
    with scratch.scratch_scope():
        [df] = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        assert df.count() == 3 and len(list(tmp_path.iterdir())) == 3
    assert set(tmp_path.iterdir()) == {tmp_path / "other-job", unscoped_folder}


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
