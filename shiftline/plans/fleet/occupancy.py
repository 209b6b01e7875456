"""Taxi occupancy, idle time and utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    least,
    try_divide,
    when,
)

from shiftline.functions.numbers import clamp_min, sum_or_zero
from shiftline.functions.times import (
    time_bucket_start,
    hours_between,
    seconds_between,
    time_bucket,
)
from shiftline.functions.windows import ordered_window, preceding_rows_window
from shiftline.operators.intervals import (
    BOUNDS,
    range_anchor,
    range_merge_aggregates,
    interval_islands,
    label_islands,
)
from shiftline.plans.shifts.model import (
    MEASURES,
    SHIFT_GAP,
    TAXI_KEY,
    is_shift,
    with_range_and_measures,
    work_end,
)


def occupied_ranges(trips: DataFrame) -> DataFrame:
    """Merge each taxi's trips into disjoint occupied ranges, with the idle time before each."""
    trip_ranges = trips.selectExpr(
        *TAXI_KEY, "trip_start AS lo", "trip_end AS hi", "1 AS n_trips"
    )
    merged_ranges = interval_islands(
        trip_ranges.filter("lo < hi"), TAXI_KEY, {"n_trips": "sum"}
    )
    idle_start = lag("hi").over(ordered_window(TAXI_KEY, ["lo"]))
    return merged_ranges.withColumn("idle_seconds", seconds_between(idle_start, "lo"))


def utilization(trips: DataFrame) -> DataFrame:
    """Compute each shift's occupied time, longest idle period and earnings per hour.

    Overlapping trip time is counted once. Zero-duration trips do not split an idle period.
    """
    has_duration = col("is_ride")
    occupied_end = when(has_duration, work_end())
    idle_start = greatest(
        F.max(occupied_end).over(preceding_rows_window(TAXI_KEY, ["lo"])), "island_lo"
    )
    occupied_delta = clamp_min(
        seconds_between(greatest("lo", "free_since"), work_end()), 0
    )
    preceding_idle = when(has_duration, seconds_between("free_since", "lo"))
    trailing_idle = seconds_between(
        coalesce(F.max(occupied_end), F.min("lo")), F.max(work_end())
    )
    shifts = (
        label_islands(_premerge_trips(trips), TAXI_KEY)
        .withColumn("free_since", idle_start)
        .groupBy(*TAXI_KEY, "island_lo")
        .agg(
            *range_merge_aggregates(MEASURES),
            sum_or_zero(occupied_delta, has_duration).alias("occupied_seconds"),
            greatest(F.max(preceding_idle), trailing_idle).alias(
                "longest_idle_seconds"
            ),
        )
        .filter(is_shift())
    )
    span_seconds = seconds_between("lo", work_end())
    return shifts.select(
        *TAXI_KEY,
        *BOUNDS,
        span_seconds.alias("span_seconds"),
        "occupied_seconds",
        "longest_idle_seconds",
        try_divide(least("occupied_seconds", span_seconds), span_seconds).alias(
            "utilization"
        ),
        try_divide("shift_total", hours_between("lo", work_end())).alias(
            "total_per_hour"
        ),
    )


def _premerge_trips(trips: DataFrame) -> DataFrame:
    """Pre-merge trips whose unpadded ranges overlap, so that idle gaps are preserved.

    Zero-duration trips add no occupied time and are merged separately, using only the shift gap.
    """
    has_duration = expr("trip_start < trip_end")
    hour_start = time_bucket_start(time_bucket("lo", SHIFT_GAP), SHIFT_GAP)
    bucket = when(has_duration, range_anchor(("trip_start", "trip_end"))).otherwise(
        hour_start
    )
    grouped = with_range_and_measures(trips).groupBy(
        *TAXI_KEY, has_duration.alias("is_ride"), bucket.alias("cell")
    )
    return grouped.agg(*range_merge_aggregates(MEASURES))
