"""Write the shifts table and update it incrementally, matching the result of a full refresh.

Like trips, stored sessions are intervals with mergeable measures. Merging them with the new
trips is therefore equivalent to sessionizing all trips, even for late-arriving data.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_date, when

from shiftline.functions.times import day_number, week_start_date, timestamp, week_start
from shiftline.operators.incremental import incremental_filter
from shiftline.operators.intervals import merge_into_islands
from shiftline.operators.stacking import union_all
from shiftline.plans.shifts.change_feed import SHIFT_CHANGES, compute_shift_changes
from shiftline.plans.shifts.model import (
    MEASURES,
    SHIFT_GAP,
    TAXI_KEY,
    is_shift,
    preaggregate_trips,
    shift_id,
)
from shiftline.plans.tables import SHIFT_COLUMNS, SHIFTS, TRIPS
from shiftline.sources.warehouse import Snapshot, Table, Transaction, Warehouse, Weeks

log = logging.getLogger(__name__)

_LOADED_THROUGH_KEY = "shifts.loaded_through"
_TRIPS_VERSION_KEY = "shifts.trips_version"
_ADDITIVE_LOADED_THROUGH_KEY = "additive_shifts.loaded_through"
_OUT_OF_ORDER_LOAD_KEY = "trips.last_out_of_turn"

_EPOCH_DATE = date(1970, 1, 1)


def get_high_water_mark(snapshot: Snapshot) -> datetime | None:
    """Return the ``created_at`` up to which trips have been merged into the shifts table."""
    high_water_mark = snapshot.mark(_LOADED_THROUGH_KEY)
    return datetime.fromisoformat(high_water_mark) if high_water_mark else None


def get_all_high_water_marks(snapshot: Snapshot) -> list[datetime]:
    """Return the ``created_at`` high-water marks of the exact and additive updates, if set."""
    marks = (
        snapshot.mark(key)
        for key in (_LOADED_THROUGH_KEY, _ADDITIVE_LOADED_THROUGH_KEY)
    )
    return [datetime.fromisoformat(mark) for mark in marks if mark]


def is_behind_high_water_mark(snapshot: Snapshot, created_at: datetime) -> bool:
    """Return whether an update would skip trips with this ``created_at`` as already processed."""
    return any(mark >= created_at for mark in get_all_high_water_marks(snapshot))


def record_out_of_order_load(changes: Transaction) -> None:
    """Record a load with an older ``created_at`` than trips already stored.

    A concurrent update could miss these trips, so whichever commits second fails with a conflict.
    """
    changes.rely_on(_LOADED_THROUGH_KEY)
    changes.rely_on(_ADDITIVE_LOADED_THROUGH_KEY)
    changes.set_mark(_OUT_OF_ORDER_LOAD_KEY, changes.version)


def record_additive_run(changes: Transaction, high_water_mark: datetime) -> None:
    """Record an additive update's ``created_at`` high-water mark for loads to check against."""
    changes.rely_on(_OUT_OF_ORDER_LOAD_KEY)
    changes.set_mark(_ADDITIVE_LOADED_THROUGH_KEY, high_water_mark.isoformat())


def read_shifts(
    source: Warehouse | Snapshot, weeks: Weeks | None = None, table: Table = SHIFTS
) -> DataFrame:
    """Read the stored shifts, optionally limited to those that start in ``weeks``."""
    return source.read(table, weeks).filter(is_shift()).selectExpr(*SHIFT_COLUMNS)


def update_shifts(
    warehouse: Warehouse, trips: DataFrame | None = None, change_feed: bool = False
) -> None:
    """Merge the trips loaded since the last run into the shifts table, in one commit.

    ``trips`` is the trips table. It defaults to the warehouse's table, in which case only files
    written since the last run are scanned. With ``change_feed``, the shifts that the run inserts,
    updates or merges are appended to :data:`SHIFT_CHANGES`.
    """
    warehouse.change(lambda changes: merge_new_loads(changes, trips, change_feed))


def refresh_shifts(warehouse: Warehouse, trips: DataFrame | None = None) -> None:
    """Rebuild the shifts table from all trips, overwriting the existing table."""
    with warehouse.transaction() as changes:
        changes.clear(SHIFTS)
        changes.set_mark(_LOADED_THROUGH_KEY, None)
        changes.set_mark(_TRIPS_VERSION_KEY, None)
        merge_new_loads(changes, trips)


def merge_new_loads(
    changes: Transaction, trips: DataFrame | None = None, change_feed: bool = False
) -> None:
    """Merge the trips created after the high-water mark, then advance the mark."""
    use_warehouse_trips = trips is None
    if use_warehouse_trips:
        last_read_snapshot = changes.warehouse.snapshot(
            changes.mark(_TRIPS_VERSION_KEY) or 0
        )
        trips = changes.read_since(TRIPS, last_read_snapshot)
        changes.rely_on(_OUT_OF_ORDER_LOAD_KEY)
    new_trips = incremental_filter(
        trips, "created_at", after=get_high_water_mark(changes)
    )
    spans = _collect_weekly_spans(new_trips)
    if not spans:
        return
    weeks = _find_affected_weeks(changes, SHIFTS, spans)
    high_water_mark = max(span.last_load for span in spans)
    log.info(
        "merging the trips created up to %s into %d weeks of shifts",
        high_water_mark,
        len(weeks),
    )
    if change_feed:
        feed = compute_shift_changes(changes.read(SHIFTS, weeks), new_trips)
        feed = feed.withColumn("loaded_through", timestamp(high_water_mark))
        changes.append(SHIFT_CHANGES, feed, rebalance=False)
    _rewrite_weeks(changes, SHIFTS, weeks, new_trips)
    changes.set_mark(_LOADED_THROUGH_KEY, high_water_mark.isoformat())
    if use_warehouse_trips:
        changes.set_mark(_TRIPS_VERSION_KEY, changes.version)


def merge_backdated_trips(changes: Transaction, imported_trips: DataFrame) -> None:
    """Merge imported trips created at or before the high-water mark, which updates would skip."""
    record_out_of_order_load(changes)
    if high_water_mark := get_high_water_mark(changes):
        merge_trips(
            changes,
            incremental_filter(imported_trips, "created_at", up_to=high_water_mark),
        )


def merge_trips(
    changes: Transaction, new_trips: DataFrame, table: Table = SHIFTS
) -> set[date]:
    """Merge unprocessed trips into the sessions in ``table`` and return the rewritten weeks."""
    weeks = _find_affected_weeks(changes, table, _collect_weekly_spans(new_trips))
    if weeks:
        _rewrite_weeks(changes, table, weeks, new_trips)
    return weeks


def merge_sessions_with_trips(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    """Merge stored ``sessions`` with additional ``trips`` to produce rows for the shifts table.

    An extended shift keeps its ID, and merged shifts take the ID of the earliest one.
    """
    ranges = union_all(sessions, preaggregate_trips(trips))
    return (
        merge_into_islands(ranges, TAXI_KEY, {**MEASURES, "first_lo": "min"})
        .withColumn("first_lo", when(is_shift(), coalesce("first_lo", "lo")))
        .withColumns(
            {
                "shift_id": shift_id("first_lo"),
                "last_day": day_number("hi"),
                "shift_week": week_start("lo"),
            }
        )
    )


def _rewrite_weeks(
    changes: Transaction, table: Table, weeks: Weeks, new_trips: DataFrame
) -> None:
    changes.replace(
        table, merge_sessions_with_trips(changes.read(table, weeks), new_trips), weeks
    )


def _collect_weekly_spans(trips: DataFrame) -> list[Row]:
    """Collect the covered day range and latest load time for each week in which trips start."""
    spans = trips.groupBy(week_start_date("trip_start").alias("week")).agg(
        day_number(F.min("trip_start")).alias("first_day"),
        day_number(F.max("trip_end") + SHIFT_GAP).alias("last_day"),
        F.max("created_at").alias("last_load"),
    )
    return spans.collect()


def _find_affected_weeks(
    snapshot: Snapshot, table: Table, spans: list[Row]
) -> set[date]:
    """Return the weeks in ``spans``, plus any whose sessions may overlap or adjoin the spans."""
    weeks = {span.week for span in spans}
    other_weeks = snapshot.weeks_of(table) - weeks
    if not spans or not other_weeks:
        return weeks
    last_day_by_week = (
        snapshot.read(table, other_weeks)
        .filter(col("last_day") >= min(span.first_day for span in spans))
        .groupBy(to_date("shift_week"))
        .agg(F.max("last_day"))
    )
    for week, last_day in last_day_by_week.collect():
        first_day = (week - _EPOCH_DATE).days
        if any(
            first_day <= span.last_day and span.first_day <= last_day for span in spans
        ):
            weeks.add(week)
    return weeks
