"""Taxi duty hours and rest periods.

A taxi's shifts are over an hour apart, so the date range bounds the size of each window partition.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    unix_date,
    when,
)

from shiftline.functions.times import (
    HOUR,
    time_bucket_start,
    hours_between,
    seconds_between,
    time_bucket,
)
from shiftline.functions.windows import (
    ordered_window,
    preceding_rows_window,
    trailing_window,
)
from shiftline.operators.intervals import range_merge_aggregates, premerge_ranges
from shiftline.operators.stacking import union_all
from shiftline.operators.sweeps import daily_peak_concurrency, split_at_midnight
from shiftline.plans.shifts.model import (
    EARNINGS_MEASURES,
    TAXI_KEY,
    is_shift,
    qualifies,
    with_range_and_measures,
    work_end,
)

MIN_REST_HOURS = 8
GAP_MINUTES = (15, 30, 60, 120, 240)


def rest_periods(
    shifts: DataFrame, min_rest_hours: float = MIN_REST_HOURS
) -> DataFrame:
    """Compute the rest before each shift and the shift count since the last sufficient rest."""
    taxi_window = ordered_window(TAXI_KEY, ["lo"])
    shift_no = col("shift_no")
    run_start = when(col("rest_hours") < min_rest_hours, None).otherwise(shift_no)
    return (
        shifts.select(
            *TAXI_KEY,
            "lo",
            work_end().alias("work_end"),
            hours_between(lag(work_end()).over(taxi_window), "lo").alias("rest_hours"),
            row_number().over(taxi_window).cast("bigint").alias("shift_no"),
        )
        .withColumn("run_length", shift_no - F.max(run_start).over(taxi_window) + 1)
        .drop("shift_no")
    )


def duty_hours(shifts: DataFrame) -> DataFrame:
    """Compute each taxi's duty hours per calendar day and over a rolling seven-day window."""
    hours = F.sum(seconds_between("lo", "hi")) / HOUR.total_seconds()
    window_7d = trailing_window(TAXI_KEY, unix_date("duty_day"), 7)
    return (
        split_at_midnight(shifts.withColumn("hi", work_end()))
        .groupBy(*TAXI_KEY, col("day").alias("duty_day"))
        .agg(hours.alias("duty_hours"))
        .withColumn("hours_7d", F.sum("duty_hours").over(window_7d))
        .withColumn("days_7d", count("*").over(window_7d).cast("int"))
    )


def supply_and_demand(shifts: DataFrame, trips: DataFrame) -> DataFrame:
    """Count taxis on shift, shifts started and paid pickups per clock hour.

    A taxi never has two shifts in the same hour, so the shift count equals the distinct taxi count.
    """
    first_hour = time_bucket("lo", HOUR)
    last_hour = time_bucket(work_end(), HOUR)
    exploded_hours = explode(sequence(first_hour, last_hour))
    supply = shifts.select(first_hour.alias("first_hour"), exploded_hours.alias("hour"))
    demand = trips.filter(qualifies()).select(
        time_bucket("trip_start", HOUR).alias("hour")
    )
    return (
        union_all(supply, demand)
        .groupBy(time_bucket_start("hour", HOUR).alias("hour_start"))
        .agg(
            count("first_hour").alias("n_taxis"),
            count_if(expr("first_hour = hour")).alias("shifts_started"),
            count_if(isnull("first_hour")).alias("pickups"),
        )
        .withColumn("pickups_per_taxi", expr("pickups / n_taxis"))
    )


def peak_shifts(shifts: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent shifts and when it was first reached."""
    peaks = daily_peak_concurrency(shifts.select("lo", work_end().alias("hi")))
    return peaks.withColumnsRenamed({"day": "peak_day", "peak": "peak_shifts"})


def gap_sensitivity(
    trips: DataFrame, gap_minutes: Sequence[int] = GAP_MINUTES
) -> DataFrame:
    """Compute shift statistics for each session gap threshold in ``gap_minutes``.

    Trips are sorted once, then each idle gap is compared against every threshold.
    """
    gaps = sorted(set(gap_minutes))
    min_gap = timedelta(minutes=gaps[0])
    premerged = premerge_ranges(
        with_range_and_measures(trips, min_gap), TAXI_KEY, EARNINGS_MEASURES, min_gap
    )
    idle_start = F.max("hi").over(preceding_rows_window(TAXI_KEY, ["lo"]))
    session_starts = {str(gap): _chain_start(timedelta(minutes=gap)) for gap in gaps}
    shifts = (
        premerged.withColumn("hi", col("hi") - min_gap)
        .withColumn("idle", col("lo") - idle_start)
        .withColumns(session_starts)
        .groupBy(*TAXI_KEY, *session_starts)
        .agg(*range_merge_aggregates(EARNINGS_MEASURES))
        .select("*", posexplode(array(*session_starts)).alias("gap_no", "chain"))
        .groupBy(*TAXI_KEY, "chain", get(lit(gaps), "gap_no").alias("gap_minutes"))
        .agg(*range_merge_aggregates(EARNINGS_MEASURES))
        .filter(is_shift())
        .withColumn("hours", hours_between("lo", "hi"))
    )
    exploded_gaps = explode(lit(gaps)).alias("gap_minutes")
    # Add a null placeholder row per threshold so it appears in the output even with no shifts.
    return (
        union_all(
            shifts, trips.sparkSession.range(1, numPartitions=1).select(exploded_gaps)
        )
        .groupBy("gap_minutes")
        .agg(
            count("trip_count").alias("n_shifts"),
            count_if(col("trip_count") == 1).alias("single_trip_shifts"),
            avg("trip_count").alias("mean_trips"),
            avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
            F.max("shift_total").alias("max_total"),
        )
    )


def _chain_start(gap: timedelta) -> Column:
    """Return each row's session start; a new session starts when ``idle`` exceeds ``gap``."""
    session_start = when(col("idle") <= gap, None).otherwise(col("lo"))
    return F.max(session_start).over(ordered_window(TAXI_KEY, ["lo"]))
