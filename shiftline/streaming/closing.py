"""Emit each shift once, when no on-time trip can still change it.

A trip is late if it starts more than the allowed lateness before the latest start of any earlier
load. Spark's built-in watermark advances per micro-batch and silently drops late rows. This one
advances per load, so the result does not depend on how loads are batched, and late trips are kept.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from shiftline.functions.times import day_number, timestamp
from shiftline.operators.incremental import high_water_mark
from shiftline.operators.intervals import merge_into_islands
from shiftline.operators.ordered import running_max
from shiftline.operators.stacking import union_all
from shiftline.operators.validation import split_valid_rejects
from shiftline.plans.shifts.model import (
    EARNINGS_MEASURES,
    TAXI_KEY,
    is_shift,
    preaggregate_trips,
)
from shiftline.plans.tables import SHIFT_SUMMARY_COLUMNS
from shiftline.schemas import DATASETS
from shiftline.sources.scratch import materialize
from shiftline.sources.warehouse import Table, Transaction, Warehouse
from shiftline.streaming.runner import commit_batches

LATENESS_LIMIT = timedelta(days=14)

CLOSED_SHIFTS = Table("closed_shifts", SHIFT_SUMMARY_COLUMNS)
OPEN_SESSIONS = Table("open_stretches", SHIFT_SUMMARY_COLUMNS)

# Late trips retain all their columns so that they can be imported from this table.
LATE_TRIPS = Table("late_trips", DATASETS["trips"])

_LATEST_START_KEY = "closed_shifts.latest_start"


def emit_closed_shifts(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: timedelta = LATENESS_LIMIT,
) -> StreamingQuery:
    """Append closed shifts to :data:`CLOSED_SHIFTS` and late trips to :data:`LATE_TRIPS`.

    Loads must arrive in ``created_at`` order and must not be split across micro-batches.
    """
    process_batch = partial(_close_shifts_in_batch, lateness=lateness)
    return commit_batches(trips, warehouse, CLOSED_SHIFTS.name, process_batch, every)


def _close_shifts_in_batch(
    changes: Transaction, trips: DataFrame, lateness: timedelta
) -> None:
    prev_max_start = datetime.fromisoformat(
        changes.mark(_LATEST_START_KEY) or datetime.min.isoformat()
    )
    loads = _get_latest_starts(trips)
    is_late = col("trip_start") + lateness < greatest(
        "latest_before", timestamp(prev_max_start)
    )
    on_time_trips, late_trips = split_valid_rejects(
        trips.join(loads, "created_at"), is_late
    )

    intervals = union_all(
        changes.read(OPEN_SESSIONS), preaggregate_trips(on_time_trips)
    )
    sessions = materialize(merge_into_islands(intervals, TAXI_KEY, EARNINGS_MEASURES))
    max_start = max(prev_max_start, high_water_mark(loads, "latest") or prev_max_start)
    is_closed = col("hi") + lateness < timestamp(max_start)
    changes.clear(OPEN_SESSIONS)
    changes.append_all(
        {
            CLOSED_SHIFTS: sessions.filter(is_closed & is_shift()),
            OPEN_SESSIONS: sessions.filter(~is_closed),
            LATE_TRIPS: late_trips,
        }
    )
    changes.set_mark(_LATEST_START_KEY, max_start.isoformat())


def _get_latest_starts(trips: DataFrame) -> DataFrame:
    """Return the max trip_start per load (``latest``) and over prior loads (``latest_before``)."""
    loads = trips.groupBy("created_at").agg(F.max("trip_start").alias("latest"))
    loads_by_day = loads.withColumn("slice", day_number("created_at"))
    return materialize(running_max(loads_by_day, [], ["created_at"], "latest"))
