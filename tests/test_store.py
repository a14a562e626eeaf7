"""Tests that store commits are atomic and never corrupt existing data."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from seatpost.sources import store as store_module
from seatpost.sources.store import CommitMarker, Store, Table
from tests.support import collect_sorted_tuples

ITEMS = Table("items", key=("key",))
OTHER = Table("other")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key int, value string"
    ).coalesce(1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_failed_commit_leaves_store_unchanged(spark, store, rows):
    store.commit(ITEMS.replace(rows((1, "old"))), CommitMarker("step", 1))
    failing_df = spark.range(1).select(
        raise_error(lit("lost")).cast("int").alias("key")
    )

    with pytest.raises(PySparkException):
        store.commit(
            ITEMS.replace(rows((1, "new"))),
            OTHER.replace(failing_df),
            CommitMarker("step", 2),
        )

    reopened_store = Store(spark, store.root)
    assert collect_sorted_tuples(reopened_store.read("items")) == [(1, "old")]
    assert reopened_store.marks == {"step": 1} and "other" not in reopened_store
    reopened_store.commit(ITEMS.replace(rows((1, "newer"))))
    assert collect_sorted_tuples(reopened_store.read("items")) == [(1, "newer")]
    assert collect_sorted_tuples(Store(spark, store.root, version=1).read("items")) == [
        (1, "old")
    ]


def test_conflicting_commit_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.commit(CommitMarker("by", "first"))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(CommitMarker("by", "second"))
    assert Store(spark, store.root).marks == {"by": "first"}


def test_store_opens_at_latest_version(spark, store):
    for version in range(1, 20):
        store.commit(CommitMarker("number", version))
        assert Store(spark, store.root).version == version


def test_upserts_replace_rows_by_key_and_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    expected = {}
    for i in range(6):
        updates = {i % 2 or None: f"v{i}", 10 + i: "once"}
        store.commit(ITEMS.upsert(rows(*updates.items())))
        expected |= updates
        assert collect_sorted_tuples(store.read("items")) == collect_sorted_tuples(
            rows(*expected.items())
        )
        assert len(store.folders("items")) <= 2


def test_tiered_compaction_preserves_appended_rows(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "FAN_IN", 3)
    folder_counts = []
    for i in range(10):
        store.commit(ITEMS.append(rows((i // 2, "twice"))))
        folder_counts.append(len(store.folders("items")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_tuples(store.read("items")) == [
        (i // 2, "twice") for i in range(10)
    ]


def test_add_new_skips_existing_keys(store, rows, tmp_path):
    partitioned_table = Table("items", key=("key",), partition_by=("value",))
    store.commit(partitioned_table.add_new(rows((1, "007"))))
    store.commit(partitioned_table.add_new(rows((1, "changed"), (2, "b"))))
    store.commit(partitioned_table.add_new(rows((2, "b"))))
    assert collect_sorted_tuples(store.read("items")) == [(1, "007"), (2, "b")]
    assert {path.name for path in tmp_path.glob("items/*/value=*")} == {
        "value=007",
        "value=b",
    }
