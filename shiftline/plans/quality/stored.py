"""Audit stored trips for data quality issues that cleaning does not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    min_by,
    row_number,
    struct,
    when,
)

from shiftline.functions.columns import any_of, is_true, alias_columns
from shiftline.functions.numbers import zero_if_null, sum_or_zero
from shiftline.functions.times import HOUR, week_start_date, seconds_between, week_start
from shiftline.functions.windows import ordered_window
from shiftline.operators.keyed import find_duplicate_candidates
from shiftline.operators.sweeps import count_overlaps
from shiftline.plans.shifts.model import TAXI_KEY, qualifies
from shiftline.sources.scratch import materialize

AMOUNT_TOLERANCE = 0.005
METER_ROUNDING_SECONDS = 900
MAX_MILES_PER_HOUR = 100.0

# Trips that match on all of these columns are treated as duplicates.
RIDE_DEDUP_KEY = (
    "taxi_id",
    "trip_start",
    "trip_end",
    "trip_seconds",
    "trip_miles",
    "trip_total",
)


def find_cross_week_duplicates(trips: DataFrame) -> DataFrame:
    """Return trip ids stored in multiple weeks, with the extra revenue from their duplicates.

    An id is unique within a week, so its row count is bounded by the number of weeks.
    """
    row_num = row_number().over(
        ordered_window(["trip_id"], ["created_at", "trip_start"])
    )
    return (
        find_duplicate_candidates(trips, ["trip_id"])
        .withColumn("copy_no", row_num)
        .groupBy("trip_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("taxi_id").alias("n_taxis"),
            F.min("trip_start").alias("first_start"),
            F.max("trip_start").alias("last_start"),
            min_by("trip_start", "copy_no").alias("original_start"),
            sum_or_zero("trip_total", col("copy_no") > 1).alias("extra_total"),
        )
        .filter(week_start_date("first_start") < week_start_date("last_start"))
    )


def find_rekeyed_duplicates(trips: DataFrame) -> DataFrame:
    """Return qualifying trips that duplicate an earlier trip under a different id."""
    candidates = find_duplicate_candidates(trips.filter(qualifies()), RIDE_DEDUP_KEY)
    candidates = materialize(
        candidates.select("trip_id", "created_at", *RIDE_DEDUP_KEY)
    )
    keyed_trips = candidates.withColumn("ride", struct(*RIDE_DEDUP_KEY))
    originals = keyed_trips.groupBy("ride").agg(
        min_by("trip_id", struct("created_at", "trip_id")).alias("original_trip_id"),
        count("*").alias("n_copies"),
    )
    return (
        keyed_trips.join(materialize(originals), "ride")
        .filter("trip_id != original_trip_id")
        .select(
            "trip_id",
            "trip_start",
            "taxi_id",
            "trip_total",
            "original_trip_id",
            "n_copies",
        )
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that overlap other trips of the same taxi, with the overlap count."""
    ranges = trips.selectExpr(
        *TAXI_KEY, "trip_id", "trip_start AS lo", "trip_end AS hi"
    )
    return (
        count_overlaps(ranges, TAXI_KEY, ["trip_id"])
        .filter("n_overlaps > 0")
        .selectExpr(
            "trip_id", "lo AS trip_start", "hi AS trip_end", "taxi_id", "n_overlaps"
        )
    )


def find_inconsistent_trips(trips: DataFrame) -> DataFrame:
    """Return trips that fail a consistency check on total, metered duration or speed."""
    flags = _inconsistency_flags()
    flagged = trips.filter(any_of(flags.values()))
    return flagged.select("trip_id", "trip_start", "taxi_id", *alias_columns(flags))


def disqualify_suspect_trips(trips: DataFrame) -> DataFrame:
    """Set ``trip_total`` to null for rekeyed duplicates and inconsistent trips.

    These trips still take part in sessionization, but are excluded from shift measures.
    """
    join_keys = ["trip_id", "trip_start"]
    duplicates = materialize(
        find_rekeyed_duplicates(trips).select(*join_keys, "original_trip_id")
    )
    is_suspect = any_of(
        [isnotnull("original_trip_id"), *_inconsistency_flags().values()]
    )
    vetted_total = when(~is_suspect, col("trip_total"))
    vetted = trips.join(duplicates, join_keys, "left").withColumn(
        "trip_total", vetted_total
    )
    return vetted.select(*trips.columns)


def _inconsistency_flags() -> dict[str, Column]:
    seconds = col("trip_seconds")
    expected_total = (
        col("fare")
        + zero_if_null("tips")
        + zero_if_null("tolls")
        + zero_if_null("extras")
    )
    duration_error = F.abs(seconds - seconds_between("trip_start", "trip_end"))
    exceeds_max_speed = (
        col("trip_miles") * HOUR.total_seconds() > seconds * MAX_MILES_PER_HOUR
    )
    return {
        "bad_total": is_true(
            F.abs(col("trip_total") - expected_total) > AMOUNT_TOLERANCE
        ),
        "bad_seconds": is_true(
            (seconds < 0) | (duration_error > METER_ROUNDING_SECONDS)
        ),
        "bad_speed": is_true((seconds > 0) & exceeds_max_speed),
    }


def arrival_profile(trips: DataFrame) -> DataFrame:
    """Aggregate each week's trips by load delay in weeks, with the cumulative share loaded."""
    weeks_late = (
        datediff(week_start_date("created_at"), week_start_date("trip_start")) / 7
    ).cast("int")
    week_window = Window.partitionBy("trip_week")
    cumulative_share = F.sum("n_trips").over(week_window.orderBy("weeks_late")) / F.sum(
        "n_trips"
    ).over(week_window)
    return (
        trips.groupBy(
            week_start("trip_start").alias("trip_week"), weeks_late.alias("weeks_late")
        )
        .agg(
            count("*").alias("n_trips"),
            count_distinct("created_at").alias("n_loads"),
            F.sum("trip_total").alias("total"),
        )
        .withColumn("arrived_share", cumulative_share)
    )
