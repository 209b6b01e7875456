"""Load staged data with row-level error handling, so one invalid value does not fail a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shiftline.functions.times import timestamp
from shiftline.operators.keyed import insert_ignore
from shiftline.plans.ingest.ledger import BatchStatus, with_insert_counts
from shiftline.plans.ingest.rules import (
    STAGED_ROW_KEY,
    WEEKLY_KEY,
    check_once,
    split_valid_invalid,
)
from shiftline.plans.ingest.storage import (
    to_trip_rows,
    read_match_candidates,
    reserve_load_timestamp,
)
from shiftline.plans.tables import BATCH_LOG, FAILED_BATCHES, QUARANTINE, TRIPS
from shiftline.sources.scratch import scratch_scope
from shiftline.sources.warehouse import Transaction, Warehouse


def load_leniently(warehouse: Warehouse, staged_rows: DataFrame) -> DataFrame:
    """Insert new valid rows from ``staged_rows`` and quarantine invalid rows in a single commit.

    Returns the ``outcome`` of every row: its quarantine reason, 'duplicate' or 'inserted'.
    """
    checked_rows = check_once(staged_rows)
    with warehouse.transaction() as txn:
        inserted = _insert_valid_rows(txn, checked_rows).selectExpr(
            *STAGED_ROW_KEY, "'inserted' AS fate"
        )
    return checked_rows.join(inserted, list(STAGED_ROW_KEY), "left").selectExpr(
        *STAGED_ROW_KEY,
        "trip_id",
        "coalesce(reason, fate, 'duplicate') AS outcome",
        "bad_column"
    )


def salvage_failed(warehouse: Warehouse) -> None:
    """Load the valid rows of failed batches instead of waiting for the batches to be fixed.

    The ledger then shows the batches as salvaged and counts their quarantined rows as rejected.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        if not txn.folders_of(FAILED_BATCHES):
            return
        checked_rows = check_once(txn.read(FAILED_BATCHES))
        batches = checked_rows.groupBy("batch_id").agg(
            F.max("source").alias("source"),
            count("*").alias("n_rows"),
            count("reason").alias("n_rejected"),
        )
        null_columns = dict.fromkeys(["arrived_at", "n_lines", "error"], lit(None))
        entries = with_insert_counts(
            batches, _insert_valid_rows(txn, checked_rows)
        ).withColumns({"status": lit(BatchStatus.SALVAGED), **null_columns})
        txn.append(BATCH_LOG, entries, rebalance=False)
        txn.clear(FAILED_BATCHES)


def _insert_valid_rows(txn: Transaction, checked_rows: DataFrame) -> DataFrame:
    """Append new valid rows to trips and invalid rows to quarantine; return the inserted trips."""
    valid_rows, invalid_rows = split_valid_invalid(checked_rows)
    new_rows = insert_ignore(
        valid_rows, read_match_candidates(txn, valid_rows), WEEKLY_KEY, STAGED_ROW_KEY
    )
    new_trips = to_trip_rows(new_rows, timestamp(reserve_load_timestamp(txn)))
    txn.append_all({TRIPS: new_trips, QUARANTINE: invalid_rows})
    return txn.read_since(TRIPS, txn.base)
