"""Assign each trip a shift and sequence number, for drilling down from a shift to its trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from shiftline.functions.columns import alias_columns
from shiftline.functions.numbers import zero_if_null
from shiftline.functions.ranges import range_contains
from shiftline.functions.windows import ordered_window, preceding_rows_window
from shiftline.operators.intervals import (
    BOUNDS,
    range_merge_aggregates,
    label_islands,
    premerge_ranges,
)
from shiftline.operators.ordered import MAX_SLICE_ROWS, slice_by_day
from shiftline.plans.shifts.model import (
    SHIFT_GAP,
    TAXI_KEY,
    is_shift,
    qualifies,
    with_range,
)
from shiftline.schemas import TRIP_ORDER

TAXI_SLICE_KEY = (*TAXI_KEY, "slice")


def slice_trips(
    trips: DataFrame, extra_columns: Sequence[str] = (), max_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Return trips with ``qualifies``, ``extra_columns`` and a ``slice`` for ordered windows."""
    projected = trips.select(
        *TAXI_KEY, *TRIP_ORDER, *extra_columns, qualifies().alias("qualifies")
    )
    return slice_by_day(projected, TAXI_KEY, TRIP_ORDER, max_rows)


def assign_trips_to_sessions(
    trips: DataFrame, extra_columns: Sequence[str] = (), max_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Add each trip's session (lo, hi, n_trips, trip_count) and its ``trip_no`` within it.

    A session can span weeks, so trips are numbered within each slice and then offset by the
    session's trip count in the preceding slices.
    """
    sliced_trips = slice_trips(trips, extra_columns, max_rows)
    count_measures = {"n_trips": "sum", "trip_count": "sum"}
    ranges = with_range(sliced_trips).selectExpr(
        "*", "1 AS n_trips", "int(qualifies) AS trip_count"
    )
    session_key = [*TAXI_KEY, "island_lo"]
    session_window = Window.partitionBy(*session_key)
    preceding_slices = preceding_rows_window(session_key, ["slice"])
    session_slices = (
        label_islands(
            premerge_ranges(ranges, TAXI_SLICE_KEY, count_measures, SHIFT_GAP), TAXI_KEY
        )
        .groupBy(*session_key, "slice")
        .agg(*range_merge_aggregates(count_measures))
        .select(
            *TAXI_SLICE_KEY,
            zero_if_null(F.sum("n_trips").over(preceding_slices)).alias("trips_before"),
            col("island_lo").alias("lo"),
            F.max("hi").over(session_window).alias("hi"),
            *alias_columns(
                {name: F.sum(name).over(session_window) for name in count_measures}
            ),
        )
    )
    slice_row_number = row_number().over(
        ordered_window(["lo", *TAXI_SLICE_KEY], TRIP_ORDER)
    )
    return (
        sliced_trips.join(session_slices, list(TAXI_SLICE_KEY))
        .filter(range_contains(BOUNDS, "trip_start"))
        .withColumn("trip_no", col("trips_before") + slice_row_number)
        .drop("slice", "trips_before")
    )


def tag_trips(trips: DataFrame) -> DataFrame:
    """Tag each trip with its shift's bounds and its sequence number, or nulls if it has no shift."""
    shift_columns = {name: when(is_shift(), col(name)) for name in (*BOUNDS, "trip_no")}
    return assign_trips_to_sessions(trips).select(
        "trip_id", "trip_start", "taxi_id", "qualifies", *alias_columns(shift_columns)
    )
