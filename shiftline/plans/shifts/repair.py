"""Rebuild parts of the shifts table from the trips, leaving all other rows unchanged."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, explode

from shiftline.functions.ranges import days_spanned, range_contains, overlaps
from shiftline.functions.times import WEEK, timestamp
from shiftline.operators.incremental import incremental_filter
from shiftline.operators.intervals import BOUNDS, find_overlapping_islands
from shiftline.operators.range_joins import containment_join
from shiftline.plans.extents import (
    to_epoch_day,
    collect_day_spans,
    compute_extents,
    weeks_overlapping,
)
from shiftline.plans.shifts.incremental import (
    merge_sessions_with_trips,
    get_high_water_mark,
    read_shifts,
)
from shiftline.plans.shifts.model import SHIFT_GAP, TAXI_KEY, is_shift, with_range
from shiftline.plans.tables import SHIFTS, TRIPS
from shiftline.sources.scratch import materialize
from shiftline.sources.warehouse import Transaction, Warehouse, count_rows_per_week

_REBUILD_RANGE_COLUMNS = (*TAXI_KEY, *BOUNDS)


def repair_shifts(txn: Transaction, removed: DataFrame) -> DataFrame:
    """Rebuild the sessions that contained the ``removed`` trips, which ``txn`` has deleted.

    Sessions may shrink, split or be deleted. Returns the replacement shifts (taxi_id, lo).
    All other shifts keep their IDs.
    """
    high_water_mark = get_high_water_mark(txn)
    if high_water_mark is None:
        return txn.read(SHIFTS, weeks=()).select(*TAXI_KEY, "lo")
    processed_trips = incremental_filter(
        removed, "created_at", up_to=high_water_mark
    ).select(*TAXI_KEY, "trip_start")
    day_spans = collect_day_spans(processed_trips, "trip_start", "trip_start")
    stored_sessions = txn.read(
        SHIFTS, weeks_overlapping(compute_extents(txn, SHIFTS), day_spans)
    )
    affected_sessions = containment_join(
        processed_trips,
        stored_sessions.select(*_REBUILD_RANGE_COLUMNS),
        TAXI_KEY,
        "trip_start",
    )
    return _rebuild_ranges(
        txn, materialize(affected_sessions.select(*_REBUILD_RANGE_COLUMNS).distinct())
    )


def backfill_week(
    warehouse: Warehouse, week_start: date, trips: DataFrame | None = None
) -> DataFrame:
    """Fully rebuild and return the shifts that overlap the week starting on Monday ``week_start``.

    Trips past the high-water mark are excluded so the next update does not double-count them.
    Other weeks are scanned only if they have rows near this week or a session extends into them.
    """
    start = datetime.combine(week_start, time())
    with warehouse.transaction() as txn:
        trip_extents = compute_extents(txn, TRIPS) if trips is None else []
        shift_extents = compute_extents(txn, SHIFTS)

        def read_ranges_within(margin: timedelta) -> DataFrame:
            day_spans = [
                (
                    to_epoch_day(week_start) - margin.days - 1,
                    to_epoch_day(week_start + WEEK) + margin.days,
                )
            ]
            candidate_trips = (
                txn.read(TRIPS, weeks_overlapping(trip_extents, day_spans))
                if trips is None
                else trips
            )
            # Include the stored bounds so that no stale row straddles a rebuild range's boundary.
            stored_sessions = txn.read(
                SHIFTS, weeks_overlapping(shift_extents, day_spans)
            )
            return (
                with_range(candidate_trips)
                .select(*_REBUILD_RANGE_COLUMNS)
                .union(stored_sessions.select(*_REBUILD_RANGE_COLUMNS))
            )

        if get_high_water_mark(txn) is not None:
            ranges = find_overlapping_islands(
                read_ranges_within, TAXI_KEY, start, start + WEEK, SHIFT_GAP
            )
            _rebuild_ranges(txn, ranges, trips)
        weeks = weeks_overlapping(
            compute_extents(txn, SHIFTS),
            [(to_epoch_day(week_start), to_epoch_day(week_start) + 6)],
        )
    period = (timestamp(start), timestamp(start + WEEK))
    return read_shifts(txn, weeks).filter(overlaps(BOUNDS, period))


def _rebuild_ranges(
    txn: Transaction, ranges: DataFrame, trips: DataFrame | None = None
) -> DataFrame:
    """Rebuild the sessions in ``ranges``, which must be disjoint per taxi and split no session."""
    days = ranges.select(explode(days_spanned(BOUNDS)).alias("day"))
    weeks = count_rows_per_week(days, date_from_unix_date("day"))
    if weeks:
        if trips is None:
            trips = txn.read(TRIPS, weeks)
        period = (timestamp(min(weeks)), timestamp(max(weeks)) + WEEK)
        candidate_trips = trips.filter(range_contains(period, "trip_start"))
        processed_trips = incremental_filter(
            candidate_trips, "created_at", up_to=get_high_water_mark(txn)
        )
        stored_sessions = txn.read(SHIFTS, weeks)
        rebuilt_sessions = _rebuild_sessions(
            containment_join(
                processed_trips, ranges, TAXI_KEY, "trip_start", "left_semi"
            ),
            outdated=containment_join(
                stored_sessions, ranges, TAXI_KEY, "lo", "left_semi"
            ),
        )
        unaffected_sessions = containment_join(
            stored_sessions, ranges, TAXI_KEY, "lo", "left_anti"
        )
        txn.replace(SHIFTS, unaffected_sessions.unionByName(rebuilt_sessions), weeks)
    shifts = txn.read(SHIFTS, weeks).filter(is_shift()).select(*TAXI_KEY, "lo")
    return containment_join(shifts, ranges, TAXI_KEY, "lo", "left_semi")


def _rebuild_sessions(trips: DataFrame, outdated: DataFrame) -> DataFrame:
    """Sessionize ``trips``; a shift covering an outdated shift's ``first_lo`` inherits its ID."""
    original_starts = outdated.filter(is_shift()).selectExpr(
        *TAXI_KEY, "first_lo", "first_lo AS lo", "first_lo AS hi"
    )
    return merge_sessions_with_trips(original_starts, trips).filter(
        "trip_count IS NOT NULL"
    )
