"""Additive shift updates, for deployments whose existing results were produced this way.

Ranges built from new trips are aggregated over all trips and added to the stored shifts they
overlap. Old trips can therefore be double-counted, and stored shifts never merge with each other,
so the table drifts from a full rebuild. The default, :mod:`shiftline.plans.shifts.incremental`,
does not drift.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from shiftline.functions.columns import any_of, first_matching_name, alias_columns
from shiftline.functions.numbers import zero_if_null, sum_or_zero
from shiftline.functions.ranges import range_union
from shiftline.functions.times import TICK, day_number, timestamp, week_start
from shiftline.operators.incremental import high_water_mark, incremental_filter
from shiftline.operators.intervals import (
    BOUNDS,
    range_merge_aggregates,
    interval_islands,
    measure_aggregates,
)
from shiftline.operators.range_joins import overlap_join
from shiftline.operators.stacking import union_all
from shiftline.plans.extents import (
    DaySpan,
    collect_day_spans,
    compute_extents,
    weeks_loaded_between,
    weeks_overlapping,
)
from shiftline.plans.shifts.incremental import record_additive_run
from shiftline.plans.shifts.model import (
    MEASURES,
    SHIFT_GAP,
    SUM_COLUMNS,
    TAXI_KEY,
    build_shifts,
    loaded_before,
    qualifies,
    shift_id,
    with_range_and_measures,
    with_range,
)
from shiftline.plans.tables import SHIFT_COLUMNS, TRIPS
from shiftline.schemas import TIMESTAMP
from shiftline.sources.scratch import materialize, scratch_scope
from shiftline.sources.warehouse import Table, Transaction, Warehouse, Weeks

log = logging.getLogger(__name__)

# first_lo is the shift's start time when first inserted; action is its merge outcome in a run.
ADDITIVE_COLUMNS = {**SHIFT_COLUMNS, "first_lo": TIMESTAMP, "action": "string"}

# run_no is the run that last rewrote the row's week partition.
ADDITIVE_SHIFTS = Table(
    "additive_shifts",
    {**ADDITIVE_COLUMNS, "run_no": "int", "shift_week": TIMESTAMP},
    week_column="shift_week",
)

# The high-water mark of an empty shifts table.
INITIAL_HIGH_WATER_MARK = datetime(1970, 1, 1)

_RUN_COUNT_KEY = "additive_shifts.runs"
_STORED_BOUNDS = ("stored_lo", "stored_hi")


def update_additively(
    warehouse: Warehouse, trips: DataFrame | None = None
) -> DataFrame:
    """Run the additive model once and return its table; the first run is a full build.

    A stored shift that overlaps multiple new ranges cannot be merged by key. It is left unchanged
    with the action 'conflict', and the number of conflicts is logged as a warning.
    Only the week partitions that overlap the new ranges are read and rewritten.
    """
    with scratch_scope(warehouse.spark):
        run_no = warehouse.change(lambda txn: _apply_additive_update(txn, trips))
    action = when(col("run_no") == run_no, col("action")).otherwise("kept")
    return (
        warehouse.read(ADDITIVE_SHIFTS)
        .withColumn("action", action)
        .select(*ADDITIVE_COLUMNS)
    )


def _apply_additive_update(txn: Transaction, trips: DataFrame | None) -> int:
    run_no = (txn.mark(_RUN_COUNT_KEY) or 0) + 1
    txn.set_mark(_RUN_COUNT_KEY, run_no)
    metadata_columns = {"run_no": lit(run_no), "shift_week": week_start("lo")}
    trip_extents = compute_extents(txn, TRIPS) if trips is None else []
    record_additive_run(
        txn,
        max((row.last_load for row in trip_extents), default=INITIAL_HIGH_WATER_MARK),
    )

    def read_source_trips(weeks: Weeks | None) -> DataFrame:
        return txn.read(TRIPS, weeks) if trips is None else trips

    if run_no == 1:
        initial_shifts = _as_inserted(build_shifts(read_source_trips(None)))
        txn.append(ADDITIVE_SHIFTS, initial_shifts.withColumns(metadata_columns))
        return run_no

    shift_extents = compute_extents(txn, ADDITIVE_SHIFTS)
    watermark = max(
        (row.last_load for row in shift_extents), default=INITIAL_HIGH_WATER_MARK
    )
    recent_trips = read_source_trips(
        weeks_loaded_between(trip_extents, watermark + TICK)
    )
    ranges = materialize(
        build_new_ranges(
            incremental_filter(recent_trips, "created_at", after=watermark)
        )
    )
    if spans := collect_day_spans(ranges):
        aggregated_ranges = aggregate_ranges(
            ranges, read_source_trips(weeks_overlapping(trip_extents, spans)), spans
        )
        weeks = weeks_overlapping(shift_extents, spans)
        merged = merge_additively(txn.read(ADDITIVE_SHIFTS, weeks), aggregated_ranges)
        written = txn.replace(
            ADDITIVE_SHIFTS, merged.withColumns(metadata_columns), weeks
        )
        if conflict_count := written.filter("action = 'conflict'").count():
            log.warning(
                "%d shifts overlap several new ranges and were left unchanged",
                conflict_count,
            )
    return run_no


def build_new_ranges(new_trips: DataFrame) -> DataFrame:
    """Sessionize only the newly loaded trips into (taxi_id, lo, hi) ranges."""
    return interval_islands(with_range(new_trips), TAXI_KEY, {}, SHIFT_GAP)


def aggregate_ranges(
    ranges: DataFrame, trips: DataFrame, spans: Sequence[DaySpan]
) -> DataFrame:
    """Aggregate the qualifying trips overlapping each range. Ranges must lie within ``spans``."""
    first_day, last_day = map(day_number, BOUNDS)
    overlaps_span = any_of(
        (first_day <= end) & (last_day >= start) for start, end in spans
    )
    candidates = with_range_and_measures(trips.filter(qualifies())).filter(
        overlaps_span
    )
    trip_ranges = candidates.withColumnsRenamed(dict(zip(BOUNDS, _STORED_BOUNDS)))
    matches = overlap_join(ranges, trip_ranges, TAXI_KEY, _STORED_BOUNDS)
    return matches.groupBy(*TAXI_KEY, *BOUNDS).agg(*measure_aggregates(MEASURES))


def match_stored_shifts(ranges: DataFrame, stored_shifts: DataFrame) -> DataFrame:
    """Left join each range to the stored shifts it overlaps (shift_id, stored_lo, stored_hi)."""
    shifts = stored_shifts.selectExpr(
        "shift_id", *TAXI_KEY, "lo AS stored_lo", "hi AS stored_hi"
    )
    return overlap_join(ranges, shifts, TAXI_KEY, _STORED_BOUNDS, "left")


def preview_matches(new_trips: DataFrame, stored_shifts: DataFrame) -> DataFrame:
    """List and number the stored shifts that each range of ``new_trips`` would be added to."""
    range_window = Window.partitionBy(*TAXI_KEY, "lo")
    return match_stored_shifts(build_new_ranges(new_trips), stored_shifts).select(
        *TAXI_KEY,
        *BOUNDS,
        count("stored_lo").over(range_window.orderBy("stored_lo")).alias("match_no"),
        count("stored_lo").over(range_window).alias("n_matches"),
        *_STORED_BOUNDS,
    )


def merge_additively(
    stored_shifts: DataFrame, aggregated_ranges: DataFrame
) -> DataFrame:
    """Upsert aggregated ranges into stored shifts on shift_id: add to matches, insert the rest."""
    matches = materialize(match_stored_shifts(aggregated_ranges, stored_shifts))
    increments = (
        matches.filter("shift_id IS NOT NULL")
        .groupBy("shift_id")
        .agg(
            count("*").alias("n_ranges"),
            struct(*range_merge_aggregates(MEASURES)).alias("new"),
        )
    )
    update_exprs = {
        **dict(zip(BOUNDS, range_union(BOUNDS, ("new.lo", "new.hi")))),
        **{
            name: zero_if_null(name) + col(f"new.{name}")
            for name in ("trip_count", *SUM_COLUMNS)
        },
        "updated_at": col("new.updated_at"),
    }
    is_update = col("n_ranges") == 1
    action = first_matching_name(
        {"kept": isnull("n_ranges"), "updated": is_update}
    ).otherwise("conflict")
    merged_columns = {
        name: when(is_update, value).otherwise(col(name))
        for name, value in update_exprs.items()
    }
    existing = stored_shifts.join(increments, "shift_id", "left").withColumns(
        {**merged_columns, "action": action}
    )
    inserted = _as_inserted(matches.filter("shift_id IS NULL"))
    return union_all(existing, inserted).selectExpr(*ADDITIVE_COLUMNS)


def _as_inserted(shifts: DataFrame) -> DataFrame:
    return shifts.withColumns(
        {"shift_id": shift_id(), "first_lo": col("lo"), "action": lit("inserted")}
    )


def get_trips_after_high_water_mark(trips: DataFrame, last_run: datetime) -> DataFrame:
    """Return the trips the next run reads, assuming loads before ``last_run`` were processed.

    The high-water mark is the latest processed load with a qualifying trip, so later loads
    without one are reprocessed.
    """
    is_processed = loaded_before(last_run)
    watermark = (
        high_water_mark(trips.filter(is_processed & qualifies()), "created_at")
        or INITIAL_HIGH_WATER_MARK
    )
    return (
        incremental_filter(trips, "created_at", after=watermark)
        .select("trip_id", "trip_start", "taxi_id", "created_at")
        .withColumns({"mark": timestamp(watermark), "seen_before": is_processed})
    )


def audit_drift(additive_shifts: DataFrame, rebuilt_shifts: DataFrame) -> DataFrame:
    """Reconcile each taxi's additive shifts against a full rebuild.

    An additive shift is wrong if no rebuilt shift has the same bounds and trip count.
    """
    is_full = col("is_full")
    metrics = {
        "full_shifts": count_if(is_full),
        "additive_shifts": count_if(~is_full),
        "wrong_shifts": when(bool_or(is_full), 0).otherwise(count("*")),
        "full_trips": sum_or_zero("trip_count", is_full),
        "additive_trips": sum_or_zero("trip_count", ~is_full),
        "full_total": sum_or_zero("shift_total", is_full),
        "additive_total": sum_or_zero("shift_total", ~is_full),
    }
    all_shifts = union_all(
        rebuilt_shifts.withColumn("is_full", lit(True)),
        additive_shifts.withColumn("is_full", lit(False)),
    )
    shift_metrics = all_shifts.groupBy(*TAXI_KEY, *BOUNDS, "trip_count").agg(
        *alias_columns(metrics)
    )
    return shift_metrics.groupBy(*TAXI_KEY).agg(
        *measure_aggregates(dict.fromkeys(metrics, "sum"))
    )
