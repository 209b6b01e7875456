"""Rules for sessionizing trips into shifts.

Each trip defines an interval from its start until an hour after its end. A *session* ``[lo, hi)``
is a maximal run of one taxi's overlapping or adjacent intervals. A *shift* is a session with at
least one *qualifying* trip: one with a non-null total and a nonzero duration or distance.
Non-qualifying trips connect and extend sessions, but are excluded from all measures.
"""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, md5, when

from shiftline.functions.numbers import zero_if_null
from shiftline.functions.times import timestamp
from shiftline.operators.intervals import interval_islands, premerge_ranges
from shiftline.plans.tables import SHIFT_COLUMNS

SHIFT_GAP = timedelta(hours=1)
TAXI_KEY = ("taxi_id",)

# Maps each shift measure to the trip column it sums over qualifying trips.
SUM_COLUMNS = {
    "shift_seconds": "trip_seconds",
    "shift_miles": "trip_miles",
    "shift_fare": "fare",
    "shift_tips": "tips",
    "shift_tolls": "tolls",
    "shift_extras": "extras",
    "shift_total": "trip_total",
}
MEASURES = {
    "trip_count": "sum",
    **dict.fromkeys(SUM_COLUMNS, "sum"),
    "updated_at": "max",
}
EARNINGS_MEASURES = {"trip_count": "sum", "shift_total": "sum"}

# Trip columns required to build shifts.
SHIFT_INPUTS = (
    *TAXI_KEY,
    "trip_start",
    "trip_end",
    *SUM_COLUMNS.values(),
    "created_at",
)


@cache
def qualifies() -> Column:
    """Return whether a trip counts toward its shift's measures; never null."""
    has_time_or_distance = (zero_if_null("trip_seconds") != 0) | (
        zero_if_null("trip_miles") != 0
    )
    return isnotnull("trip_total") & has_time_or_distance


def is_shift() -> Column:
    """Return whether a session contains a qualifying trip."""
    return col("trip_count") > 0


def padded_end(gap: timedelta = SHIFT_GAP) -> Column:
    """Return the trip's end time plus the session ``gap``."""
    return col("trip_end") + gap


def work_end() -> Column:
    """Return the end time of a session's last trip."""
    return col("hi") - SHIFT_GAP


def shift_id(first_lo: str = "lo") -> Column:
    """Hash the shift's start as first written and its taxi into an ID that is stable on retry."""
    return md5(concat(col(first_lo).cast("string"), lit("|"), "taxi_id"))


def loaded_before(cutoff: datetime) -> Column:
    """Return whether a trip was loaded before ``cutoff``."""
    return col("created_at") < timestamp(cutoff)


def with_range(trips: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Add each trip's interval ``[lo, hi)``, from its start to its end plus ``gap``."""
    return trips.withColumns({"lo": col("trip_start"), "hi": padded_end(gap)})


def with_range_and_measures(trips: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Add each trip's interval and its contribution to each of :data:`MEASURES`."""
    return with_range(trips, gap).withColumns(_trip_measures())


@cache
def _trip_measures() -> dict[str, Column]:
    source_columns = {**SUM_COLUMNS, "updated_at": "created_at"}
    measures = {
        name: when(qualifies(), col(source)) for name, source in source_columns.items()
    }
    return {"trip_count": qualifies().cast("bigint"), **measures}


def preaggregate_trips(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips into one interval with measures per taxi and start hour."""
    return premerge_ranges(
        with_range_and_measures(trips), TAXI_KEY, MEASURES, SHIFT_GAP
    )


def build_sessions(trips: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Build all sessions and their measures, including sessions with no qualifying trip."""
    return interval_islands(
        with_range_and_measures(trips, gap), TAXI_KEY, MEASURES, gap
    )


def build_shifts(trips: DataFrame) -> DataFrame:
    """Sessionize ``trips`` and return the sessions that are shifts."""
    shifts = build_sessions(trips).filter(is_shift())
    return shifts.withColumn("shift_id", shift_id()).selectExpr(*SHIFT_COLUMNS)
