"""Run the shift jobs on a directory of input datasets, each in an isolated warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shiftline.functions.columns import alias_columns
from shiftline.operators.incremental import incremental_filter
from shiftline.operators.range_joins import containment_join
from shiftline.plans.ingest.archive import (
    create_warehouse_with_trips,
    run_during_import,
)
from shiftline.plans.ingest.corrections import (
    apply_corrections_with_shifts,
    find_largest_load,
    roll_back_load,
)
from shiftline.plans.shifts.additive import (
    audit_drift,
    preview_matches,
    get_trips_after_high_water_mark,
    update_additively,
)
from shiftline.plans.shifts.change_feed import SHIFT_CHANGES
from shiftline.plans.shifts.incremental import (
    read_shifts,
    refresh_shifts,
    update_shifts,
)
from shiftline.plans.shifts.model import TAXI_KEY, build_shifts, loaded_before
from shiftline.plans.shifts.placement import tag_trips
from shiftline.plans.shifts.repair import backfill_week
from shiftline.plans.shifts.versions import (
    compute_weekly_metrics_by_version,
    write_monthly_versions,
)
from shiftline.sources.datasets import read_staged, read_trips
from shiftline.sources.replay import compute_split_points
from shiftline.sources.warehouse import Warehouse

# Cutoff for queries that compare two runs: the earlier run processes the loads before this time.
LAST_RUN = datetime(2025, 1, 1)
BACKFILL_WEEK = date(2024, 12, 30)


def build_shifts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the shifts table and return it."""
    warehouse = Warehouse.scratch(spark)
    refresh_shifts(warehouse, read_trips(spark, data_dir))
    return read_shifts(warehouse)


def update_shifts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shifts in three incremental batches and return the final table."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    for cutoff in [*compute_split_points(trips, "created_at"), None]:
        update_shifts(warehouse, incremental_filter(trips, "created_at", up_to=cutoff))
    return read_shifts(warehouse)


def update_shifts_additive(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Run the additive model on the loads before ``last_run``, then on all; return its table."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    update_additively(warehouse, trips.filter(loaded_before(last_run)))
    return update_additively(warehouse, trips)


def additive_drift_audit(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Measure per-taxi drift from a full refresh after two additive runs."""
    additive_shifts = update_shifts_additive(spark, data_dir, last_run)
    return audit_drift(additive_shifts, build_shifts(read_trips(spark, data_dir)))


def match_new_to_stored_shifts(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Match the intervals of trips loaded since ``last_run`` to the shifts built before it."""
    trips = read_trips(spark, data_dir)
    is_processed = loaded_before(last_run)
    return preview_matches(
        trips.filter(~is_processed), build_shifts(trips.filter(is_processed))
    )


def trips_past_high_water_mark(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Return the trips past the high-water mark of the additive run at ``last_run``."""
    return get_trips_after_high_water_mark(read_trips(spark, data_dir), last_run)


def shift_change_feed(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Publish and return the shift change feed for the trips loaded since ``last_run``."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    update_shifts(warehouse, trips.filter(loaded_before(last_run)))
    update_shifts(warehouse, trips, change_feed=True)
    return warehouse.read(SHIFT_CHANGES).drop("loaded_through")


def assign_trips_to_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every trip with its shift and its sequence number within that shift."""
    return tag_trips(read_trips(spark, data_dir))


def shift_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one shifts table version per load month and return each version's weekly metrics."""
    warehouse = Warehouse.scratch(spark)
    write_monthly_versions(warehouse, read_trips(spark, data_dir))
    return compute_weekly_metrics_by_version(warehouse)


def retract_load_repair_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the largest load and return all shifts, with the repaired ones flagged."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    largest_load = run_during_import(
        warehouse, data_dir, lambda: find_largest_load(trips)
    )
    refresh_shifts(warehouse)
    repaired = roll_back_load(warehouse, largest_load or datetime.min).withColumn(
        "repaired", lit(True)
    )
    shifts = read_shifts(warehouse).drop("shift_id")
    return shifts.join(repaired, ["taxi_id", "lo"], "left").fillna({"repaired": False})


def corrections_to_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate staged corrections to the shifts and count the changed trips per shift."""
    warehouse = create_warehouse_with_trips(spark, data_dir)
    refresh_shifts(warehouse)
    merged = apply_corrections_with_shifts(warehouse, read_staged(spark, data_dir))
    shifts = read_shifts(warehouse).drop("shift_id", "updated_at")
    changed_trips = merged.filter("action != 'kept'").select(
        *TAXI_KEY, "trip_start", "action"
    )
    counts = {
        f"n_{action}": count_if(col("action") == action)
        for action in ("updated", "inserted")
    }
    matched_trips = containment_join(
        changed_trips, shifts.select(*TAXI_KEY, "lo", "hi"), TAXI_KEY, "trip_start"
    )
    counts_by_shift = matched_trips.groupBy(*TAXI_KEY, "lo").agg(*alias_columns(counts))
    return shifts.join(counts_by_shift, [*TAXI_KEY, "lo"], "left").fillna(
        0, list(counts)
    )


def backfill_week_shifts(
    spark: SparkSession, data_dir: str, monday: date = BACKFILL_WEEK
) -> DataFrame:
    """Write the shifts table, then backfill the shifts that overlap one week."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    refresh_shifts(warehouse, trips)
    return backfill_week(warehouse, monday, trips).drop("shift_id")
