"""Maintain the trips table: assign load timestamps, import history and compact partitions."""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from shiftline.functions.times import TICK, iso_week, iso_year, week_start
from shiftline.operators.bloom import bloom_prefilter
from shiftline.operators.incremental import high_water_mark
from shiftline.plans.ingest.rules import WEEKLY_KEY
from shiftline.plans.shifts.incremental import (
    get_all_high_water_marks,
    merge_backdated_trips,
)
from shiftline.plans.shifts.model import padded_end
from shiftline.plans.tables import TRIPS
from shiftline.sources.warehouse import (
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    count_rows_per_week,
    week_of,
)

_LAST_CREATED_AT_KEY = "trips.last_created_at"


def next_stamp(snapshot: Snapshot) -> datetime:
    """Return the next load's ``created_at``: the current UTC time, kept strictly increasing."""
    last_created_at = _get_last_created_at(snapshot) or high_water_mark(
        snapshot.read(TRIPS), "created_at"
    )
    lower_bounds = [
        ts + TICK for ts in (last_created_at, *get_all_high_water_marks(snapshot)) if ts
    ]
    return max([datetime.now(UTC).replace(tzinfo=None), *lower_bounds])


def _get_last_created_at(snapshot: Snapshot) -> datetime | None:
    iso_timestamp = snapshot.mark(_LAST_CREATED_AT_KEY)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def reserve_load_timestamp(txn: Transaction) -> datetime:
    """Reserve and return the ``created_at`` for the load committed by ``txn``."""
    created_at = next_stamp(txn)
    txn.set_mark(_LAST_CREATED_AT_KEY, created_at.isoformat())
    return created_at


def reserve_timestamp_range(
    warehouse: Warehouse, count: int, earliest: datetime
) -> datetime:
    """Reserve ``count`` consecutive load timestamps at or after ``earliest``; return the first."""

    def reserve(txn: Transaction) -> datetime:
        range_start = max(earliest, (_get_last_created_at(txn) or datetime.min) + TICK)
        txn.set_mark(
            _LAST_CREATED_AT_KEY, (range_start + TICK * (count - 1)).isoformat()
        )
        return range_start

    return warehouse.change(reserve)


def to_trip_rows(rides: DataFrame, created_at: Column) -> DataFrame:
    """Convert typed rides with a batch_id and row_no to trips table rows at revision 1."""
    return rides.withColumns(
        {
            "hi": padded_end(),
            "created_at": created_at,
            "revision": lit(1),
            "trip_week": week_start("trip_start"),
        }
    )


def read_match_candidates(
    snapshot: Snapshot, rides: DataFrame, table: Table = TRIPS
) -> DataFrame:
    """Read the rows of ``table`` matching ``rides`` on trip ID and week, plus some false positives.

    Partitions are pruned to the rides' weeks, and a Bloom filter avoids shuffling them for small loads.
    """
    rows_per_week = count_rows_per_week(rides, "trip_week")
    return bloom_prefilter(
        snapshot.read(table, rows_per_week),
        rides,
        WEEKLY_KEY,
        sum(rows_per_week.values()),
    )


def import_trips(warehouse: Warehouse, trips: DataFrame) -> None:
    """Append externally loaded trips without a shuffle, preserving their ``created_at``.

    Rows are imported as is, without deduplication.
    """
    unbatched_trips = trips.withColumns({"batch_id": lit(None), "row_no": lit(None)})
    with warehouse.transaction() as txn:
        rows = to_trip_rows(unbatched_trips, col("created_at"))
        imported = txn.append(TRIPS, rows, rebalance=False)
        txn.set_mark(_LAST_CREATED_AT_KEY, None)
        merge_backdated_trips(txn, imported)


def compact(warehouse: Warehouse, table: Table = TRIPS) -> None:
    """Compact weekly partitions (or an unpartitioned table) with multiple writes into evenly sized files."""

    def rewrite(txn: Transaction) -> None:
        folders = txn.folders_of(table)
        if table.week_column:
            fragmented_weeks = {
                week for week, n in Counter(map(week_of, folders)).items() if n > 1
            }
            if fragmented_weeks:
                txn.replace(table, txn.read(table, fragmented_weeks), fragmented_weeks)
        elif len(folders) > 1:
            txn.replace(table, txn.read(table))

    warehouse.change(rewrite)


def describe_weekly_partitions(trips: DataFrame) -> DataFrame:
    """Return summary statistics for each weekly partition of the trips table."""
    # Pre-aggregate by taxi and load to keep the two distinct counts cheap.
    taxi_load_stats = trips.groupBy("trip_week", "taxi_id", "created_at").agg(
        F.count("*").alias("n_trips"),
        F.min("trip_start").alias("first_start"),
        F.max("trip_start").alias("last_start"),
        F.sum("trip_total").alias("total"),
    )
    return taxi_load_stats.groupBy("trip_week").agg(
        iso_year("trip_week").alias("iso_year"),
        iso_week("trip_week").alias("iso_week"),
        F.sum("n_trips").alias("n_trips"),
        count_distinct("taxi_id").alias("n_taxis"),
        count_distinct("created_at").alias("n_loads"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("total").alias("total"),
    )
