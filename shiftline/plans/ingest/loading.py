"""Load staged batches into the trips table, atomically per batch and without duplicate trips.

Whether a batch fails depends only on its own rows, so all pending batches are processed in one
pass. Batch order only determines which copy of a duplicated trip is kept.
"""

import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode

from shiftline.functions.times import TICK, timestamp
from shiftline.operators.bloom import bloom_prefilter
from shiftline.operators.keyed import insert_ignore
from shiftline.operators.ordered import with_position
from shiftline.operators.stacking import union_all
from shiftline.plans.ingest.cleaning import (
    compute_batch_outcomes,
    failure_aggregates,
    log_batch_failures,
)
from shiftline.plans.ingest.ledger import (
    BatchStatus,
    has_status,
    check_batch_conflicts,
    read_pending_rows,
    with_insert_counts,
)
from shiftline.plans.ingest.rules import (
    WEEKLY_KEY,
    restore_raw_fields,
    check_once,
    is_reject,
)
from shiftline.plans.ingest.storage import (
    to_trip_rows,
    next_stamp,
    reserve_timestamp_range,
)
from shiftline.plans.shifts.incremental import (
    record_out_of_order_load,
    is_behind_high_water_mark,
)
from shiftline.plans.tables import BATCH_LOG, FAILED_BATCHES, REJECTS, STAGING, TRIPS
from shiftline.session import run_concurrently
from shiftline.sources.replay import compute_split_points
from shiftline.sources.scratch import materialize, scratch_scope
from shiftline.sources.warehouse import (
    CommitConflict,
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    count_rows_per_week,
    retry_on_conflict,
    week_of,
)

log = logging.getLogger(__name__)

DEFAULT_WORKERS = 4


@dataclass(frozen=True)
class PreparedLoad:
    """The uncommitted output of loading ``batches`` against a base snapshot.

    Each batch has its own ``created_at``: ``first_stamp`` plus one tick per preceding batch.
    """

    base: Snapshot
    key: Sequence[str]
    batches: DataFrame
    outcomes: DataFrame
    n_batches: int
    first_stamp: datetime
    folders: Mapping[Table, list[str]]
    emptied_staging: Sequence[str] = ()


def load_batches(
    warehouse: Warehouse, only: Column | None = None, key: Sequence[str] = WEEKLY_KEY
) -> None:
    """Clean and load all pending batches, or those whose batch_id matches the predicate ``only``.

    Trips, rejects, failed batches and the batch log are updated in one commit, so an interrupted
    run is safe to restart. An unfiltered load also drops the batches from staging.
    """

    def prepare_and_commit() -> None:
        with scratch_scope(warehouse.spark):
            if load := prepare_load(warehouse.snapshot(), only, key):
                commit_load(load)
            elif only is None:
                drop_completed_staging(warehouse)

    retry_on_conflict(prepare_and_commit)


def prepare_load(
    snapshot: Snapshot,
    only: Column | None = None,
    key: Sequence[str] = WEEKLY_KEY,
    staged: Sequence[str] | None = None,
) -> PreparedLoad | None:
    """Write a load's output without committing it; return ``None`` if no batches are pending.

    If ``staged`` is given, only those folders of the staging table are read.
    """
    if not snapshot.folders_of(STAGING):
        return None
    pending_rows = read_pending_rows(snapshot, staged)
    load = prepare_rows(
        snapshot, pending_rows if only is None else pending_rows.filter(only), key
    )
    if load and only is None and staged is None:
        return replace(load, emptied_staging=snapshot.folders_of(STAGING))
    return load


def prepare_rows(
    snapshot: Snapshot, waiting: DataFrame, key: Sequence[str]
) -> PreparedLoad | None:
    """Like :func:`prepare_load`, but for rows from any source. ``waiting`` must hold complete batches."""
    warehouse = snapshot.warehouse
    checked_rows, earliest_ts = run_concurrently(
        warehouse.spark, [partial(check_once, waiting), partial(next_stamp, snapshot)]
    )
    outcomes = compute_batch_outcomes(checked_rows, BatchStatus.LOADED)
    outcomes = with_position(outcomes, ["arrived_at", "batch_id"], "turn")
    summary = _summarize_outcomes(outcomes)
    if not summary.n_batches:
        return None

    first_ts = reserve_timestamp_range(warehouse, summary.n_batches, earliest_ts)
    accepted_rows = checked_rows.filter("NOT rejected")
    existing_trips = snapshot.read(TRIPS, summary.weeks if "trip_week" in key else None)
    candidates = bloom_prefilter(existing_trips, accepted_rows, key, summary.n_rows)
    batch_order = outcomes.filter(has_status(BatchStatus.LOADED)).select(
        "batch_id", "turn"
    )
    new_rows = insert_ignore(
        accepted_rows.join(batch_order, "batch_id"), candidates, key, ["turn", "row_no"]
    )
    rows_by_table = {
        TRIPS: to_trip_rows(new_rows, timestamp(first_ts) + col("turn") * TICK)
    }
    if summary.n_rejected:
        rows_by_table[REJECTS] = _rejected_rows(checked_rows, outcomes)
    if summary.n_failed:
        log_batch_failures(summary)
        rows_by_table[FAILED_BATCHES] = _failed_batch_rows(waiting, outcomes)
    folders = warehouse.write_all(rows_by_table)
    return PreparedLoad(
        snapshot, key, outcomes, outcomes, summary.n_batches, first_ts, folders
    )


def _rejected_rows(checked_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rejected rows of batches that passed cleaning, with their raw string fields."""
    cleaned_batches = outcomes.filter(~has_status(BatchStatus.CLEAN_FAILED))
    return restore_raw_fields(
        checked_rows.filter("rejected").join(cleaned_batches, "batch_id", "left_semi")
    )


def _failed_batch_rows(pending_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return all rows of batches that failed cleaning, and non-rejected rows of those that failed to load."""
    failures = outcomes.filter(~has_status(BatchStatus.LOADED)).select(
        "batch_id", "status"
    )
    return pending_rows.join(failures, "batch_id").filter(
        has_status(BatchStatus.CLEAN_FAILED) | ~is_reject()
    )


def _summarize_outcomes(outcomes: DataFrame) -> Row:
    """Collect the totals across all batches and the distinct ``weeks`` of their trips."""
    weeks = outcomes.select(explode("weeks").alias("week"))
    summary = union_all(outcomes, weeks).agg(
        count("batch_id").alias("n_batches"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rejected").alias("n_rejected"),
        collect_set("week").alias("weeks"),
        *failure_aggregates(),
    )
    return summary.first()


def commit_load(load: PreparedLoad) -> None:
    """Rebase a prepared load onto the latest snapshot and commit it."""
    warehouse = load.base.warehouse
    base_trip_folders = load.base.folders_of(TRIPS)
    counted_folders, log_folders = None, []
    while True:
        load = _rebase_load(load, warehouse.snapshot())
        if counted_folders != load.folders[TRIPS]:
            counted_folders = load.folders[TRIPS]
            entries = with_insert_counts(
                load.outcomes, warehouse.read_folders(TRIPS, counted_folders)
            )
            log_folders = warehouse.write(BATCH_LOG, entries, rebalance=False)
        txn = Transaction(load.base)
        if txn.folders_of(TRIPS) != base_trip_folders:
            record_out_of_order_load(txn)
        for table, folders in [*load.folders.items(), (BATCH_LOG, log_folders)]:
            txn.attach(table, folders)
        txn.detach(STAGING, load.emptied_staging)
        try:
            txn.commit()
        except CommitConflict as conflict:
            log.info("trying the commit again, since %s", conflict)
        else:
            warehouse.free(load.emptied_staging)
            log.info(
                "settled %d batches, created from %s on",
                load.n_batches,
                load.first_stamp,
            )
            return


def _rebase_load(load: PreparedLoad, latest: Snapshot) -> PreparedLoad:
    """Drop trips from ``load`` that concurrent loads have inserted, rewriting only the affected weeks.

    All weeks are rewritten with new timestamps only if a shift update has advanced the high-water
    mark past the load's timestamps.
    """
    check_batch_conflicts(load.base, latest, load.batches)
    warehouse, key, trip_folders = latest.warehouse, list(load.key), load.folders[TRIPS]
    first_ts, weeks_to_rewrite = load.first_stamp, set()
    if is_behind_high_water_mark(latest, first_ts):
        first_ts = reserve_timestamp_range(
            warehouse, load.n_batches, next_stamp(latest)
        )
        weeks_to_rewrite = set(map(week_of, trip_folders))
    if weeks_to_rewrite or latest.folders_of(TRIPS) != load.base.folders_of(TRIPS):
        conflicting_keys = _find_conflicting_keys(load, latest)
        weeks_to_rewrite = weeks_to_rewrite or count_rows_per_week(
            conflicting_keys, "trip_week"
        )
    if weeks_to_rewrite:
        rebased_trips = (
            warehouse.read_folders(
                TRIPS,
                [name for name in trip_folders if week_of(name) in weeks_to_rewrite],
            )
            .join(conflicting_keys, key, "left_anti")
            .withColumn("created_at", col("created_at") + (first_ts - load.first_stamp))
        )
        trip_folders = [
            folder for folder in trip_folders if week_of(folder) not in weeks_to_rewrite
        ]
        trip_folders += warehouse.write(TRIPS, rebased_trips, rebalance=False)
    return replace(
        load,
        base=latest,
        first_stamp=first_ts,
        folders={**load.folders, TRIPS: trip_folders},
    )


def _find_conflicting_keys(load: PreparedLoad, latest: Snapshot) -> DataFrame:
    """Return the keys and weeks of trips in ``load`` that other loads inserted since its base snapshot.

    Uses a sort-merge join hint. Spark underestimates the size of the other loads' keys and would
    otherwise broadcast them all through the driver on every commit attempt.
    """
    prepared_trips = latest.warehouse.read_folders(TRIPS, load.folders[TRIPS])
    concurrent_trips = latest.read_since(TRIPS, load.base).hint("merge")
    conflicts = prepared_trips.join(concurrent_trips, list(load.key), "left_semi")
    return materialize(conflicts.select(*dict.fromkeys([*load.key, "trip_week"])))


def load_concurrently(warehouse: Warehouse, workers: int = DEFAULT_WORKERS) -> None:
    """Distribute the pending batches across workers and load them concurrently.

    If a worker fails, its batches remain pending and the other workers still finish.
    """
    # Conflicting commits would be retried anyway; serializing them only avoids the retry cost.
    commit_lock = threading.Lock()

    def run_worker(staging_folders: Sequence[str], only: Column | None) -> None:
        with scratch_scope(warehouse.spark):
            if load := prepare_load(warehouse.snapshot(), only, staged=staging_folders):
                with commit_lock:
                    commit_load(load)

    assignments = _assign_batches_to_workers(warehouse.snapshot(), workers)
    run_concurrently(
        warehouse.spark,
        [partial(run_worker, *assignment) for assignment in assignments],
    )
    drop_completed_staging(warehouse)


def _assign_batches_to_workers(
    snapshot: Snapshot, workers: int
) -> list[tuple[list[str], Column | None]]:
    """Assign staging folders to each worker, or batch id ranges if there are too few folders.

    Range predicates are pushed down to the Parquet reader, which skips other workers' files and
    row groups.
    """
    staging_folders = snapshot.folders_of(STAGING)
    if len(staging_folders) >= workers:
        return [(staging_folders[worker::workers], None) for worker in range(workers)]
    splits = (
        compute_split_points(snapshot.read(STAGING), "batch_id", workers)
        if staging_folders
        else []
    )
    bounds = sorted({-(1 << 63) - 1, *splits, (1 << 63) - 1})
    return [
        (staging_folders, col("batch_id").between(low + 1, high))
        for low, high in pairwise(bounds)
    ]


def drop_completed_staging(
    warehouse: Warehouse, staged: Sequence[str] | None = None
) -> None:
    """Drop all staging folders, or those in ``staged``, and free their space if none has pending batches.

    Rows of failed batches are stored in a separate table and are retained.
    """

    def detach_folders(txn: Transaction) -> Sequence[str]:
        folders = [
            name for name in txn.folders_of(STAGING) if staged is None or name in staged
        ]
        if not folders or not read_pending_rows(txn, folders).isEmpty():
            return []
        txn.detach(STAGING, folders)
        return folders

    warehouse.free(warehouse.change(detach_folders))
