"""Validate, deduplicate and monitor a stream of staged rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from shiftline.functions.columns import is_true
from shiftline.operators.keyed import insert_ignore
from shiftline.operators.ordered import with_position
from shiftline.operators.stacking import union_all
from shiftline.plans.ingest.rules import (
    STAGED_ROW_KEY,
    WEEKLY_KEY,
    check_once,
    validate_rows,
    split_valid_invalid,
)
from shiftline.plans.ingest.storage import read_match_candidates
from shiftline.plans.tables import QUARANTINE
from shiftline.schemas import RIDE_FIELDS, TIMESTAMP
from shiftline.sources.warehouse import Table, Transaction, Warehouse
from shiftline.streaming.runner import commit_batches

# A batch raises an alert if it has at least MIN_BAD_ROWS invalid rows and its reject rate exceeds
# ALERT_FACTOR times the rate over the preceding RECENT_BATCHES batches.
RECENT_BATCHES = 10
MIN_BAD_ROWS = 3
ALERT_FACTOR = 2

VALID_TRIPS = Table(
    "passed_trips",
    {**RIDE_FIELDS, "batch_id": "bigint", "row_no": "bigint", "trip_week": TIMESTAMP},
    week_column="trip_week",
)
STREAM_REJECTS = replace(QUARANTINE, name="stream_rejects")
BATCH_METRICS = Table(
    "batch_monitor",
    {
        "batch_id": "bigint",
        "n_rows": "bigint",
        "n_bad": "bigint",
        "recent_share": "double",
        "alert": "boolean",
    },
)


def deduplicate(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first valid row for each trip id and week to :data:`VALID_TRIPS`.

    That table also serves as the deduplication state. Invalid rows go to :data:`STREAM_REJECTS`.
    Spark's ``dropDuplicates`` is unsuitable because it keeps an arbitrary row within a micro-batch.
    """
    return commit_batches(
        staged, warehouse, VALID_TRIPS.name, _validate_and_deduplicate, every
    )


def _validate_and_deduplicate(changes: Transaction, staged: DataFrame) -> None:
    valid_trips, rejects = split_valid_invalid(check_once(staged))
    existing_trips = read_match_candidates(changes, valid_trips, VALID_TRIPS)
    new_trips = insert_ignore(valid_trips, existing_trips, WEEKLY_KEY, STAGED_ROW_KEY)
    changes.append_all({VALID_TRIPS: new_trips, STREAM_REJECTS: rejects})


def monitor_rejects(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append a :data:`BATCH_METRICS` row per staged batch. Batches must arrive whole, in order."""
    return commit_batches(
        staged, warehouse, BATCH_METRICS.name, _record_batch_metrics, every
    )


def _record_batch_metrics(changes: Transaction, staged: DataFrame) -> None:
    new_batches = (
        validate_rows(staged)
        .groupBy("batch_id")
        .agg(count("*").alias("n_rows"), count("reason").alias("n_bad"))
        .withColumn("is_new", lit(True))
    )
    history = (
        changes.read(BATCH_METRICS).orderBy(desc("batch_id")).limit(RECENT_BATCHES)
    )
    batches = with_position(union_all(history, new_batches), ["batch_id"], "turn")

    # Explode each batch to the positions whose lookback includes it, avoiding a global window.
    position = col("turn")
    rolling_totals = (
        batches.withColumn(
            "turn", explode(sequence(position + 1, position + RECENT_BATCHES))
        )
        .groupBy("turn")
        .agg(F.sum("n_rows").alias("recent_rows"), F.sum("n_bad").alias("recent_bad"))
    )
    # Cross-multiply to compare the rates exactly, using decimals to avoid overflow.
    n_bad, recent_bad = (
        col(name).cast("decimal(19)") for name in ("n_bad", "recent_bad")
    )
    exceeds_threshold = (
        n_bad * col("recent_rows") > recent_bad * col("n_rows") * ALERT_FACTOR
    )
    metrics = (
        batches.filter("is_new")
        .join(rolling_totals, "turn", "left")
        .withColumn("recent_share", expr("recent_bad / recent_rows"))
        .withColumn("alert", is_true((n_bad >= MIN_BAD_ROWS) & exceeds_threshold))
    )
    changes.append(BATCH_METRICS, metrics, rebalance=False)
