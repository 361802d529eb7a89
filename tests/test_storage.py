from pathlib import Path
from types import SimpleNamespace

import pytest

from cardscope import Batch, Store
from cardscope.storage.compaction import compact
from cardscope.storage.scratch import materialize, scratch_folder
from tests.support import assert_same_rows, create_df, collect_rows, settings


@pytest.fixture
def cells(spark):
    return lambda *rows: create_df(spark, "month string, total long", rows)


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.path)


def test_transaction_commits_atomically(store, cells):
    store.publish("a", cells(("2024-01", 1)))
    with store.update() as txn:
        txn.overwrite("a", cells(("2024-01", 2)))
        txn.overwrite("b", cells(("2024-01", 3)))
        assert reopen_store(store).table_names == ["a"]
        assert collect_rows(reopen_store(store).read("a")) == [("2024-01", 1)]
    assert [collect_rows(reopen_store(store).read(name)) for name in "ab"] == [
        [("2024-01", 2)],
        [("2024-01", 3)],
    ]


def test_failed_transaction_is_not_visible_to_readers(store, cells):
    store.publish("a", cells(("2024-01", 1)))
    with pytest.raises(RuntimeError), store.update(Batch("load")) as txn:
        uncommitted = txn.append("a", cells(("2024-01", 2)))
        raise RuntimeError("stopped")
    assert collect_rows(reopen_store(store).read("a")) == [("2024-01", 1)]
    assert not reopen_store(store).has_applied(Batch("load"))
    assert store.unused_paths() == [str(Path(uncommitted.paths[0]).parent)]


def test_existing_reader_keeps_its_snapshot(store, cells):
    snapshot_df = store.publish("a", cells(("2024-01", 1)))
    store.publish("a", cells())
    assert collect_rows(snapshot_df) == [("2024-01", 1)]
    assert store.read("a").isEmpty() and store.read("a").columns == ["month", "total"]


def test_partition_overwrite_preserves_other_partitions(store, cells):
    with store.update() as txn:
        txn.overwrite(
            "a", cells(("2024-01", 1), ("2024-02", 2), ("2024-03", 3)), "month"
        )
    january_paths = store.table("a").only(["2024-01"]).paths
    with store.update() as txn:
        txn.replace(
            store.table("a").only(["2024-02", "2024-03"]),
            cells(("2024-02", 5)),
            "month",
        )
    assert_same_rows(store.read("a"), [("2024-01", 1), ("2024-02", 5)])
    assert store.table("a").only(["2024-01"]).paths == january_paths
    assert store.unused_paths(keep_versions=2) == []
    assert [Path(path).name for path in store.unused_paths(keep_versions=1)] == [
        "part=2024-02",
        "part=2024-03",
    ]


def test_only_large_partitions_are_split_across_write_tasks(spark, store):
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 1000 = 0, '2024-01', '2024-02') AS month", "id"
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ), store.update() as txn:
        table = txn.overwrite("a", skewed_df, "month")
    small_month_files, large_month_files = (
        len(table.only([month]).read().inputFiles()) for month in table.partitions
    )
    assert small_month_files == 1 and large_month_files > 3


def test_applied_stream_batches_are_tracked_by_high_water_mark(store):
    with store.update(Batch("stream", 4)):
        pass
    assert [
        reopen_store(store).has_applied(Batch("stream", batch_id))
        for batch_id in (3, 4, 5)
    ] == [True, True, False]


def test_write_conflict_fails_instead_of_losing_update(store, cells):
    stale_store = reopen_store(store)
    store.publish("a", cells(("2024-01", 1)))
    with pytest.raises(FileExistsError):
        stale_store.publish("a", cells(("2024-01", 2)))
    assert collect_rows(reopen_store(store).read("a")) == [("2024-01", 1)]


def test_unpublished_table_cannot_be_read(store):
    with pytest.raises(FileNotFoundError, match="no published table"):
        store.read("a")


def test_compaction_preserves_rows_partitions_and_applied_batches(store, cells):
    for batch_id in range(3):
        with store.update(Batch("stream", batch_id)) as txn:
            txn.append("plain", cells(("2024-01", batch_id)))
            txn.append(
                "monthly",
                cells(("2024-01", batch_id), (f"2023-0{batch_id + 1}", 9)),
                "month",
            )
    rows_by_table = {name: collect_rows(store.read(name)) for name in store.table_names}
    compact(store, min_pieces=3)
    for name, rows in rows_by_table.items():
        assert_same_rows(store.read(name), rows)
    assert len(store.table("plain").pieces) == 1
    assert (
        len(store.table("monthly").pieces)
        == len(store.table("monthly").partitions)
        == 4
    )
    assert store.table("monthly").only(["2024-01"]).read().count() == 3
    assert store.has_applied(Batch("stream", 2))


def test_materialize_writes_to_shared_checkpoint_dir(spark, cells):
    df = materialize(cells(("2024-01", 1)), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir.removeprefix("file:")).as_posix() in file
        for file in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
