"""Ingest CSV files from an intake folder into staging and then into the trips table.

Every file gets a batch log entry, regardless of its name and even if it is empty. A logged file
is not read again unless it changes or is redelivered after being marked as processed.
"""

import random
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    localtimestamp,
    regexp_replace,
    when,
)

from shiftline.functions.columns import first_matching_name
from shiftline.functions.numbers import zero_if_null
from shiftline.plans.ingest.arrivals import MARKED_ENDING, is_marked, new_files
from shiftline.plans.ingest.cleaning import report_failures
from shiftline.plans.ingest.layout import HEADER_LINE, is_ragged, parse_records, realign
from shiftline.plans.ingest.ledger import BatchStatus, commit_step, has_status, unseen
from shiftline.plans.ingest.loading import commit_load, load_batches, prepare_rows
from shiftline.plans.ingest.rules import WEEKLY_KEY
from shiftline.plans.tables import BATCH_LOG, STAGING
from shiftline.schemas import RAW_FIELDS
from shiftline.session import run_concurrently
from shiftline.sources.folder import Folder
from shiftline.sources.scratch import scratch_scope
from shiftline.sources.text_files import (
    TextFile,
    describe_files,
    list_files,
    read_files,
)
from shiftline.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    retry_on_conflict,
)

# Maximum number of files per commit. A backlog is processed oldest first.
FILES_PER_COMMIT = 20_000

# Commits prepared writes and returns the staging folders added.
CommitFn = Callable[[], list[str]]
# Writes uncommitted output given a snapshot, file arrivals and their lines.
PrepareFn = Callable[[Snapshot, DataFrame, DataFrame], CommitFn]


def stage_files(warehouse: Warehouse, notices: DataFrame, lines: DataFrame) -> None:
    """Atomically stage each new file as its own batch.

    ``notices`` (file_id, path, arrived_at) holds arrival notifications, possibly with duplicates,
    and ``lines`` (file_id, line_no, line) holds the contents. A malformed line fails only its file.
    """
    retry_on_conflict(lambda: prepare_staging(warehouse.snapshot(), notices, lines)())


def prepare_staging(
    snapshot: Snapshot, notices: DataFrame, lines: DataFrame
) -> CommitFn:
    """Write batch log entries and staged rows for new files, and return a commit callback."""
    log_folders, entries = _write_batch_log_entries(snapshot, notices, lines)
    write = partial(
        snapshot.warehouse.write,
        STAGING,
        parse_staged_rows(entries, lines),
        rebalance=False,
    )
    staging_folders, _ = run_concurrently(
        lines.sparkSession, [write, partial(report_failures, entries)]
    )

    def commit() -> list[str]:
        commit_step(
            snapshot, entries, {BATCH_LOG: log_folders, STAGING: staging_folders}
        )
        return staging_folders

    return commit


def prepare_ingest(
    snapshot: Snapshot,
    notices: DataFrame,
    lines: DataFrame,
    key: Sequence[str] = WEEKLY_KEY,
) -> CommitFn:
    """Prepare to stage and load new files in one commit; only failed batches keep their raw rows."""
    log_folders, entries = _write_batch_log_entries(snapshot, notices, lines)
    prepare = partial(prepare_rows, snapshot, parse_staged_rows(entries, lines), key)
    load, _ = run_concurrently(
        lines.sparkSession, [prepare, partial(report_failures, entries)]
    )

    def commit() -> list[str]:
        if load:
            commit_load(
                replace(
                    load,
                    batches=entries,
                    folders={**load.folders, BATCH_LOG: log_folders},
                )
            )
        else:
            commit_step(snapshot, entries, {BATCH_LOG: log_folders})
        return []

    return commit


def validate_files(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file's CSV structure and return its log entry; files with no records count as loaded."""
    is_record = col("line_no") != HEADER_LINE
    file_stats = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count_if(is_record).alias("n_records"),
        F.min(when(is_record & is_ragged(), col("line_no"))).alias("first_ragged"),
    )
    status = first_matching_name(
        {
            BatchStatus.IGNORED: col("path").rlike(MARKED_ENDING),
            BatchStatus.STAGE_FAILED: isnotnull("first_ragged"),
            BatchStatus.LOADED: zero_if_null("n_records") == 0,
        }
    )
    error_template = (
        f"line %s has an unclosed quote or does not have {len(RAW_FIELDS)} fields"
    )
    error = when(
        has_status(BatchStatus.STAGE_FAILED),
        format_string(error_template, "first_ragged"),
    )
    n_rows = when(has_status(BatchStatus.STAGED), col("n_records")).otherwise(0)
    return (
        arrivals.join(file_stats, "file_id", "left")
        .withColumn("status", status.otherwise(BatchStatus.STAGED))
        .withColumns(
            {"n_lines": zero_if_null("n_lines"), "n_rows": n_rows, "error": error}
        )
        .withColumns({"n_rejected": lit(0), "n_inserted": lit(0)})
        .withColumnsRenamed({"file_id": "batch_id", "path": "source"})
    )


def parse_staged_rows(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the records of files that passed :func:`validate_files` into 23 string fields."""
    records = lines.filter(col("line_no") != HEADER_LINE)
    valid_batches = entries.filter(has_status(BatchStatus.STAGED)).select(
        "batch_id", "source", "arrived_at"
    )
    rows = records.selectExpr("file_id AS batch_id", "line_no AS row_no", "line")
    return parse_records(rows.join(valid_batches, "batch_id"))


def _write_batch_log_entries(
    snapshot: Snapshot, notices: DataFrame, lines: DataFrame
) -> tuple[list[str], DataFrame]:
    arrivals = unseen(
        notices.select("file_id", "path", "arrived_at").distinct(), snapshot
    )
    folders = snapshot.warehouse.write(
        BATCH_LOG, validate_files(arrivals, lines), rebalance=False
    )
    return folders, snapshot.warehouse.read_folders(BATCH_LOG, folders)


def process_files(
    warehouse: Warehouse,
    files: Sequence[TextFile],
    prepare_fn: PrepareFn,
    notices: DataFrame | None = None,
    by_header: bool = False,
) -> list[str]:
    """Read only the given ``files``, process them with ``prepare_fn`` and commit the result.

    If any files are modified or deleted during processing, retry without them.
    """
    spark = warehouse.spark

    def filter_unchanged(candidates: Sequence[TextFile]) -> list[TextFile]:
        storage = Folder(spark, files[0].state.path)
        return [file for file in candidates if storage.still_has(file.state)]

    def prepare_and_commit() -> list[str]:
        remaining_files = list(files)
        while remaining_files:
            with scratch_scope(spark):
                try:
                    commit = _prepare_files(
                        warehouse, remaining_files, prepare_fn, notices, by_header
                    )
                except Exception:
                    if filter_unchanged(remaining_files) == remaining_files:
                        raise
                else:
                    if filter_unchanged(remaining_files) == remaining_files:
                        return commit()
            remaining_files = filter_unchanged(remaining_files)
        return []

    return retry_on_conflict(prepare_and_commit)


def _prepare_files(
    warehouse: Warehouse,
    files: Sequence[TextFile],
    prepare_fn: PrepareFn,
    notices: DataFrame | None,
    by_header: bool,
) -> CommitFn:
    arrivals = describe_files(warehouse.spark, files)
    if notices is not None:
        overrides = notices.selectExpr(
            "file_id", "path AS told_path", "arrived_at AS told_at"
        )
        arrivals = arrivals.join(overrides, "file_id", "left").selectExpr(
            "file_id",
            "coalesce(told_path, path) AS path",
            "coalesce(told_at, arrived_at) AS arrived_at",
        )
    lines = read_files(
        warehouse.spark, [file for file in files if not is_marked(file.state)]
    ).lines
    return prepare_fn(
        warehouse.snapshot(), arrivals, realign(lines) if by_header else lines
    )


def stage_folder(
    warehouse: Warehouse,
    folder: str,
    notices: DataFrame | None = None,
    quiet_period: timedelta | None = None,
    by_header: bool = False,
) -> None:
    """Stage the new files under ``folder``, skipping those modified within the last ``quiet_period``.

    Files are ordered by modification time, unless they are numbered files whose paths and arrival
    times come from ``notices``. With ``by_header``, files whose header is reordered, repeated or
    missing are realigned first.
    """
    for files in batched(
        new_files(warehouse, folder, notices, quiet_period), FILES_PER_COMMIT
    ):
        process_files(warehouse, files, prepare_staging, notices, by_header)


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    notices: DataFrame | None = None,
    quiet_period: timedelta | None = None,
    by_header: bool = False,
    key: Sequence[str] = WEEKLY_KEY,
) -> None:
    """Load pending staged batches, then ingest the files that :func:`stage_folder` would select.

    This operation is idempotent.
    """
    load_batches(warehouse, key=key)
    for files in batched(
        new_files(warehouse, folder, notices, quiet_period), FILES_PER_COMMIT
    ):
        process_files(
            warehouse, files, partial(prepare_ingest, key=key), notices, by_header
        )


def reingest_file(warehouse: Warehouse, path: str) -> None:
    """Process the file at ``path`` as a new attempt, even if it is unchanged or marked as done."""
    listed_files = list_files(warehouse.spark, path)
    if not listed_files:
        raise FileNotFoundError(path)
    files = [
        replace(file, file_id=random.SystemRandom().getrandbits(63))
        for file in listed_files
    ]
    notices = describe_files(warehouse.spark, files).withColumns(
        {
            "path": regexp_replace("path", MARKED_ENDING, ".csv"),
            "arrived_at": localtimestamp(),
        }
    )
    process_files(warehouse, files, prepare_ingest, notices)


def stage_parquet(warehouse: Warehouse, path: str, copy: bool = False) -> None:
    """Register externally written Parquet batches in staging, either in place or as a ``copy``.

    Raises ``ValueError`` if any batch id already exists, since a batch is processed only once.
    """
    location = Folder(warehouse.spark, path).uri

    def register_batches(txn: Transaction) -> None:
        if location not in txn.folders_of(STAGING):
            rows = warehouse.read_folders(STAGING, [location])
            _assert_new_batch_ids(txn, rows)
            txn.attach(
                STAGING, warehouse.write(STAGING, rows, False) if copy else [location]
            )

    warehouse.change(register_batches)


def _assert_new_batch_ids(snapshot: Snapshot, rows: DataFrame) -> None:
    for table in (BATCH_LOG, STAGING):
        if snapshot.folders_of(table):
            existing_ids = snapshot.read(table).select("batch_id").distinct()
            if (
                duplicate := rows.select("batch_id")
                .distinct()
                .join(existing_ids, "batch_id")
                .first()
            ):
                raise ValueError(
                    f"batch_id {duplicate.batch_id} is taken; give the batch a new one"
                )
