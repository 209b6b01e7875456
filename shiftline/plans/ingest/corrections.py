"""Apply corrections to stored trips and keep the derived shifts consistent."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from shiftline.functions.columns import first_matching_name
from shiftline.functions.numbers import zero_if_null
from shiftline.functions.times import timestamp
from shiftline.operators.keyed import first_per_key
from shiftline.plans.extents import compute_extents, weeks_loaded_between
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
from shiftline.plans.shifts.incremental import update_shifts
from shiftline.plans.shifts.repair import repair_shifts
from shiftline.plans.tables import QUARANTINE, TRIPS
from shiftline.schemas import RIDE_FIELDS
from shiftline.sources.scratch import materialize, scratch_scope
from shiftline.sources.warehouse import Warehouse, count_rows_per_week


def apply_corrections(warehouse: Warehouse, staged_rows: DataFrame) -> DataFrame:
    """Upsert ``staged_rows`` into the trips table, keeping the latest valid version of each trip.

    Invalid rows are quarantined. Only week partitions with updated trips are rewritten, all in
    one commit. Superseded versions are removed from the shifts immediately; new versions are
    added by the next shift update. Returns the full table with an ``action`` column:
    'inserted', 'updated' or 'kept'.
    """
    key = list(WEEKLY_KEY)
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        valid_rows, invalid_rows = split_valid_invalid(check_once(staged_rows))
        latest_rows = first_per_key(
            valid_rows, key, [desc(name) for name in STAGED_ROW_KEY]
        )
        load_ts = timestamp(reserve_load_timestamp(txn))
        upserts = _new_or_changed_rows(
            latest_rows, read_match_candidates(txn, valid_rows), load_ts
        )
        written_folders = warehouse.write_all(
            {TRIPS: upserts, QUARANTINE: invalid_rows}
        )

        updated_keys = warehouse.read_folders(TRIPS, written_folders[TRIPS]).filter(
            "revision > 1"
        )
        updated_keys = materialize(updated_keys.select(*key))
        if weeks := count_rows_per_week(updated_keys, "trip_week"):
            existing_trips = txn.read(TRIPS, weeks)
            txn.replace(
                TRIPS,
                existing_trips.join(updated_keys, key, "left_anti"),
                weeks,
                rebalance=False,
            )
            repair_shifts(
                txn, removed=existing_trips.join(updated_keys, key, "left_semi")
            )
        for table, folders in written_folders.items():
            txn.attach(table, folders)
    actions = {"kept": col("created_at") != load_ts, "updated": col("revision") > 1}
    return txn.read(TRIPS).withColumn(
        "action", first_matching_name(actions).otherwise("inserted")
    )


def apply_corrections_with_shifts(
    warehouse: Warehouse, staged_rows: DataFrame
) -> DataFrame:
    """Run :func:`apply_corrections`, then update the shifts so they match a full rebuild."""
    merged_trips = apply_corrections(warehouse, staged_rows)
    update_shifts(warehouse)
    return merged_trips


def _new_or_changed_rows(
    updates: DataFrame, existing_trips: DataFrame, created_at: Column
) -> DataFrame:
    """Return the updates that are new or differ from the stored trip, with their next ``revision``."""
    ride = struct(*RIDE_FIELDS)
    current = existing_trips.select(
        *WEEKLY_KEY, ride.alias("old_ride"), expr("revision AS old_revision")
    )
    joined = updates.join(current, list(WEEKLY_KEY), "left")
    changed_rows = joined.filter(~ride.eqNullSafe(col("old_ride")))
    return to_trip_rows(changed_rows, created_at).withColumn(
        "revision", zero_if_null("old_revision") + 1
    )


def roll_back_load(warehouse: Warehouse, created_at: datetime) -> DataFrame:
    """Delete all trips from one load and repair the affected shifts in a single commit.

    Returns the shifts (taxi_id, lo) that were rebuilt from the remaining trips.
    """
    is_in_load = col("created_at") == timestamp(created_at)
    with warehouse.transaction() as txn:
        candidate_weeks = weeks_loaded_between(
            compute_extents(txn, TRIPS), created_at, created_at
        )
        weeks = count_rows_per_week(
            txn.read(TRIPS, candidate_weeks).filter(is_in_load), "trip_week"
        )
        existing_trips = txn.read(TRIPS, weeks)
        txn.replace(TRIPS, existing_trips.filter(~is_in_load), weeks, rebalance=False)
        return repair_shifts(txn, removed=existing_trips.filter(is_in_load))


def find_largest_load(trips: DataFrame) -> datetime | None:
    """Return the ``created_at`` of the load with the most trips, choosing the earliest on a tie."""
    load = (
        trips.groupBy("created_at").count().orderBy(desc("count"), "created_at").first()
    )
    return load.created_at if load else None
