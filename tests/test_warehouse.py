"""Tests for warehouse commits, conflict detection, table versioning and scratch storage."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from shiftline.plans.ingest.storage import compact, import_trips
from shiftline.plans.tables import TRIPS
from shiftline.sources.scratch import materialize, scratch_scope, shared_folder
from shiftline.sources.warehouse import CommitConflict, Table, Transaction
from tests.compare import collect_sorted_tuples
from tests.rows import MONDAY, make_trip, create_trips_df

LEFT = Table("left", {"id": "bigint"})
RIGHT = Table("right", {"id": "bigint"})


def overwrite_table(
    warehouse, table: Table, n_rows: int, tag: str | None = None
) -> None:
    with warehouse.transaction() as txn:
        txn.replace(table, warehouse.spark.range(n_rows))
        if tag:
            txn.tag(tag)


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.append_all({LEFT: spark.range(1), RIGHT: spark.range(2)})
        assert txn.read(RIGHT).count() == 2
        raise KeyboardInterrupt
    assert warehouse.latest_version() == 0
    assert warehouse.read(LEFT).isEmpty()


def test_reads_use_snapshot_isolation(warehouse):
    overwrite_table(warehouse, LEFT, 1)
    snapshot_df = warehouse.read(LEFT)
    overwrite_table(warehouse, LEFT, 2)
    assert (snapshot_df.count(), warehouse.read(LEFT).count()) == (1, 2)
    assert warehouse.snapshot(1).read(LEFT).count() == 1


def test_latest_version_is_found_for_any_history_length(warehouse):
    for version in range(1, 20):
        with warehouse.transaction() as txn:
            txn.set_mark("progress", version)
        assert (
            warehouse.snapshot().mark("progress")
            == warehouse.latest_version()
            == version
        )


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(LEFT, spark.range(1))
        overwrite_table(warehouse, RIGHT, 2)
    assert (warehouse.read(LEFT).count(), warehouse.read(RIGHT).count()) == (1, 2)


@pytest.mark.parametrize(
    "written", [LEFT, RIGHT], ids=["same table", "table derived from it"]
)
def test_commit_after_stale_read_raises_conflict(warehouse, written):
    overwrite_table(warehouse, LEFT, 1)
    txn = Transaction(warehouse.snapshot())
    txn.append(written, txn.read(LEFT))
    overwrite_table(warehouse, LEFT, 2)
    with pytest.raises(CommitConflict):
        txn.commit()
    assert warehouse.latest_version() == 2


def test_unused_folders_excludes_retained_and_tagged_versions(warehouse):
    for n_rows, tag in [(1, "first"), (2, None), (3, None), (4, None)]:
        overwrite_table(warehouse, LEFT, n_rows, tag)
    row_counts = [
        warehouse.spark.read.parquet(path).count()
        for path in warehouse.unused_folders(2)
    ]
    assert row_counts == [2]


@pytest.mark.parametrize(
    "column", ["trip_id", "taxi_id", "trip_start", "trip_end", "created_at"]
)
def test_trips_table_enforces_not_null_constraints(spark, warehouse, column):
    with pytest.raises(SparkRuntimeException, match=f"{column} must not be null"):
        import_trips(
            warehouse,
            create_trips_df(spark, make_trip("a"), make_trip("b") | {column: None}),
        )
    assert warehouse.latest_version() == 0


def test_compaction_preserves_rows_and_partition_pruning(spark, warehouse):
    for load_no in range(3):
        import_trips(
            warehouse,
            create_trips_df(
                spark, make_trip(f"a{load_no}"), make_trip(f"b{load_no}", 170, 171)
            ),
        )
    rows_before = collect_sorted_tuples(warehouse.read(TRIPS))
    compact(warehouse)
    second_week_df = warehouse.read(TRIPS, [MONDAY.date() + timedelta(weeks=1)])
    assert collect_sorted_tuples(warehouse.read(TRIPS)) == rows_before
    assert collect_sorted_tuples(second_week_df, "trip_id") == [
        ("b0",),
        ("b1",),
        ("b2",),
    ]
    assert len(second_week_df.inputFiles()) == 1


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
