"""Determine the status of each batch and move invalid rows to the rejects table."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from shiftline.functions.columns import first_matching_name
from shiftline.operators.validation import split_valid_rejects
from shiftline.plans.ingest.ledger import (
    BatchStatus,
    commit_step,
    has_status,
    read_pending_rows,
)
from shiftline.plans.ingest.rules import validate_rows, is_reject
from shiftline.plans.tables import BATCH_LOG, FAILED_BATCHES, REJECTS, STAGING
from shiftline.schemas import TIME_FIELDS
from shiftline.session import run_concurrently
from shiftline.sources.warehouse import Snapshot, Warehouse, retry_on_conflict

log = logging.getLogger(__name__)


def compute_batch_outcomes(
    validated_df: DataFrame, success_status: BatchStatus
) -> DataFrame:
    """Aggregate validated rows into each batch's status, row counts, error and trip ``weeks``.

    An unparseable timestamp in a row with all required fields fails the cleaning step, and none
    of the batch's rows are rejected or loaded. An unparseable number in a non-rejected row fails
    the load. Otherwise the status is ``success_status``, except that a batch containing only
    rejects has nothing left to load and is marked ``LOADED``.
    """
    unparseable_column = col("unreadable_column")
    error_location = struct("row_no", "unreadable_column")
    fails_cleaning = isnull("missing_column") & unparseable_column.isin(*TIME_FIELDS)
    fails_load = ~col("rejected") & unparseable_column.isNotNull()
    batches = validated_df.groupBy("batch_id").agg(
        F.max("source").alias("source"),
        F.max("arrived_at").alias("arrived_at"),
        count("*").alias("n_rows"),
        count_if("rejected").alias("n_rejected"),
        F.min(when(fails_cleaning, error_location)).alias("bad_time"),
        F.min(when(fails_load, error_location)).alias("bad_number"),
        collect_set(to_date("trip_week")).alias("weeks"),
    )
    status = first_matching_name(
        {
            BatchStatus.CLEAN_FAILED: isnotnull("bad_time"),
            BatchStatus.LOAD_FAILED: isnotnull("bad_number"),
            BatchStatus.LOADED: expr("n_rejected = n_rows"),
        }
    )
    first_error = coalesce("bad_time", "bad_number")
    error_message = concat(
        first_error["unreadable_column"],
        lit(" is unreadable in row "),
        first_error["row_no"],
    )
    return batches.withColumns(
        {
            "status": status.otherwise(success_status),
            "n_rejected": expr("IF(bad_time IS NULL, n_rejected, 0)"),
            "n_lines": lit(None).cast("bigint"),
            "error": error_message,
        }
    ).drop("bad_time", "bad_number")


def clean_batches(
    warehouse: Warehouse, staging_folders: Sequence[str] | None = None
) -> list[str]:
    """Clean all pending batches, or only those in ``staging_folders``, in a single commit.

    Returns the replacement staging folders. The load step also cleans, so this step is only
    needed to inspect rejects before loading or to split up the work.
    """
    return retry_on_conflict(
        lambda: _clean_and_commit(warehouse.snapshot(), staging_folders)
    )


def _clean_and_commit(
    snapshot: Snapshot, staging_folders: Sequence[str] | None
) -> list[str]:
    warehouse = snapshot.warehouse
    staging_folders = [
        name
        for name in snapshot.folders_of(STAGING)
        if staging_folders is None or name in staging_folders
    ]
    pending_df = read_pending_rows(snapshot, staging_folders)
    outcomes = compute_batch_outcomes(
        validate_rows(pending_df, TIME_FIELDS), BatchStatus.CLEANED
    )
    outcomes = outcomes.withColumn("n_inserted", lit(0))
    log_folders = warehouse.write(BATCH_LOG, outcomes, rebalance=False)
    entries = warehouse.read_folders(BATCH_LOG, log_folders)
    failures = entries.filter(has_status(BatchStatus.CLEAN_FAILED))
    passed_df = pending_df.join(failures, "batch_id", "left_anti")
    valid_df, rejected_df = split_valid_rejects(passed_df, is_reject())
    quarantine_dfs = {
        REJECTS: rejected_df,
        FAILED_BATCHES: pending_df.join(failures, "batch_id", "left_semi"),
    }
    cleaned_folders, quarantine_folders, _ = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.write, STAGING, valid_df, rebalance=False),
            partial(warehouse.write_all, quarantine_dfs),
            partial(report_failures, entries),
        ],
    )
    commit_step(
        snapshot,
        entries,
        {**quarantine_folders, BATCH_LOG: log_folders, STAGING: cleaned_folders},
        staging_folders,
    )
    warehouse.free(staging_folders)
    return cleaned_folders


def failure_aggregates() -> list[Column]:
    """Return the ``n_failed`` and ``example`` aggregate expressions for batch log entries."""
    example = F.min(concat("source", lit(": "), "error"))
    return [count("error").alias("n_failed"), example.alias("example")]


def log_batch_failures(summary: Row) -> None:
    """Warn if a :func:`failure_aggregates` row reports failures; the batch log lists them all."""
    if summary.n_failed:
        log.warning("%d batches failed, such as %s", summary.n_failed, summary.example)


def report_failures(entries: DataFrame) -> None:
    """Log a warning if the batch log entries include any failed batches."""
    log_batch_failures(entries.agg(*failure_aggregates()).first())
