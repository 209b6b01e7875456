"""Track the processing status and row counts of each file or batch."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)

from shiftline.functions.numbers import sum_or_zero
from shiftline.plans.tables import (
    BATCH_LOG,
    FAILED_BATCHES,
    RAW_ROW_COLUMNS,
    REJECTS,
    STAGING,
    TRIPS,
)
from shiftline.sources.folder import Folder
from shiftline.sources.warehouse import (
    CommitConflict,
    Snapshot,
    Table,
    Transaction,
    Warehouse,
)


class BatchStatus(StrEnum):
    """Batch states in lifecycle order. A batch is pending while it is staged or cleaned."""

    STAGED = "staged"
    CLEANED = "cleaned"
    IGNORED = "ignored"
    STAGE_FAILED = "stage_failed"
    CLEAN_FAILED = "clean_failed"
    LOAD_FAILED = "load_failed"
    LOADED = "loaded"
    SALVAGED = "salvaged"


def has_status(*statuses: BatchStatus) -> Column:
    """Return whether the ``status`` column is one of ``statuses``."""
    return col("status").isin(*statuses)


def unseen(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the rows of ``files`` whose file_id is not in the batch log."""
    logged_ids = snapshot.read(BATCH_LOG).selectExpr("batch_id AS file_id")
    return files.join(logged_ids, "file_id", "left_anti")


def read_pending_rows(
    snapshot: Snapshot, staging_folders: Sequence[str] | None = None
) -> DataFrame:
    """Read the staged rows of pending batches, optionally limited to ``staging_folders``."""
    completed_batches = snapshot.read(BATCH_LOG).filter(
        ~has_status(BatchStatus.STAGED, BatchStatus.CLEANED)
    )
    folders = (
        snapshot.folders_of(STAGING) if staging_folders is None else staging_folders
    )
    return snapshot.warehouse.read_folders(STAGING, folders).join(
        completed_batches, "batch_id", "left_anti"
    )


def check_batch_conflicts(base: Snapshot, latest: Snapshot, batches: DataFrame) -> None:
    """Raise :class:`CommitConflict` if any of ``batches`` has a new status since ``base``."""
    if latest.folders_of(BATCH_LOG) != base.folders_of(BATCH_LOG):
        entries = latest.read_since(BATCH_LOG, base).join(
            batches, "batch_id", "left_semi"
        )
        # Compaction rewrites old entries, so ignore those already in the base snapshot.
        if not entries.join(
            base.read(BATCH_LOG), ["batch_id", "status"], "left_anti"
        ).isEmpty():
            raise CommitConflict("another job has handled some of the same batches")


def commit_step(
    base: Snapshot,
    batches: DataFrame,
    written_folders: Mapping[Table, Sequence[str]],
    folders_to_unstage: Sequence[str] = (),
) -> None:
    """Commit ``written_folders`` for ``batches``, retrying after concurrent commits to other batches."""
    while True:
        txn = Transaction(base.warehouse.snapshot())
        check_batch_conflicts(base, txn.base, batches)
        base = txn.base
        txn.detach(STAGING, folders_to_unstage)
        for table, folders in written_folders.items():
            txn.attach(table, folders)
        with suppress(CommitConflict):
            return txn.commit()


def read_remaining_staged_rows(snapshot: Snapshot) -> DataFrame:
    """Read all rows still in staging, from both pending and failed batches."""
    return (
        read_pending_rows(snapshot)
        .selectExpr(*RAW_ROW_COLUMNS)
        .unionByName(snapshot.read(FAILED_BATCHES))
    )


def scan_staging_storage(warehouse: Warehouse) -> DataFrame:
    """Read every row in staging storage with its batch status, including files no table references."""
    root = Folder(warehouse.spark, warehouse.root)
    paths = [
        f"{root.uri}/{table.name}"
        for table in (STAGING, FAILED_BATCHES)
        if root.exists(table.name)
    ]
    reader = warehouse.spark.read.schema(FAILED_BATCHES.schema).option(
        "recursiveFileLookup", True
    )
    statuses = read_ledger(warehouse.snapshot()).select("batch_id", "status")
    return reader.parquet(*paths).join(statuses, "batch_id", "left")


def with_insert_counts(batches: DataFrame, inserted_trips: DataFrame) -> DataFrame:
    """Add ``n_inserted``, the number of rows in ``inserted_trips`` for each batch."""
    counts = inserted_trips.groupBy("batch_id").agg(count("*").alias("n_inserted"))
    return batches.join(counts, "batch_id", "left").fillna(0, ["n_inserted"])


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Return one row per batch with its latest status, row counts and error message, if any."""
    status_rank = array_position(lit([*BatchStatus]), col("status"))
    is_loaded = has_status(BatchStatus.LOADED, BatchStatus.SALVAGED)
    n_duplicate = expr("n_rows - n_rejected - n_inserted")
    return (
        snapshot.read(BATCH_LOG)
        .groupBy("batch_id")
        .agg(
            F.max("source").alias("source"),
            F.max("arrived_at").alias("arrived_at"),
            max_by("status", status_rank).alias("status"),
            F.max("n_lines").alias("n_lines"),
            F.max("n_rows").alias("n_staged"),
            F.sum("n_rejected").alias("n_rejected"),
            F.sum("n_inserted").alias("n_inserted"),
            sum_or_zero(n_duplicate, is_loaded).alias("n_duplicate"),
            F.max("error").alias("error"),
        )
    )


def count_written_rows(snapshot: Snapshot) -> DataFrame:
    """Return each batch's status and its actual row counts in the rejects, trips and staging tables."""
    rows_by_metric = {
        "n_rejected": snapshot.read(REJECTS),
        "n_inserted": snapshot.read(TRIPS),
        "n_left": read_remaining_staged_rows(snapshot),
    }
    batches = read_ledger(snapshot).select("batch_id", "status")
    for metric, rows in rows_by_metric.items():
        counts = rows.groupBy("batch_id").agg(count("*").alias(metric))
        batches = batches.join(counts, "batch_id", "left")
    return batches.fillna(0, [*rows_by_metric])


def summarize_repeated_attempts(ledger: DataFrame) -> DataFrame:
    """Compare the first attempt with later attempts for each path processed more than once."""
    attempt_order = struct("arrived_at", "batch_id")
    first_inserted = min_by("n_inserted", attempt_order)
    return (
        ledger.filter(~has_status(BatchStatus.IGNORED))
        .groupBy(col("source").alias("path"))
        .agg(
            count("*").alias("attempts"),
            min_by("status", attempt_order).alias("first_status"),
            max_by("status", attempt_order).alias("last_status"),
            first_inserted.alias("first_inserted"),
            (F.sum("n_inserted") - first_inserted).alias("later_inserted"),
            F.sum("n_rejected").alias("n_rejected"),
        )
        .filter("attempts > 1")
    )
