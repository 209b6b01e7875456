"""Rank shifts by earnings within each week."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from shiftline.functions.numbers import round_to_cents
from shiftline.functions.times import week_start
from shiftline.operators.intervals import (
    merge_into_islands,
    label_islands,
    premerge_ranges,
    measure_aggregates,
)
from shiftline.operators.ranking import top_k
from shiftline.plans.shifts.model import (
    EARNINGS_MEASURES,
    SHIFT_GAP,
    TAXI_KEY,
    is_shift,
    loaded_before,
    with_range_and_measures,
)

TOP_N = 10


def rank_shifts(
    shifts: DataFrame, partition_by: Sequence[str] = (), places: int = TOP_N
) -> DataFrame:
    """Return the top shifts per ``shift_week`` and ``partition_by``, ranked in ``row_num``.

    A shift belongs to the week in which it starts. Totals are rounded to cents for comparison,
    and ties are broken by lowest taxi id, then earliest start.
    """
    order_by = [round_to_cents("shift_total").desc_nulls_first(), "taxi_id", "lo"]
    weekly_shifts = shifts.withColumn("shift_week", week_start("lo"))
    return top_k(weekly_shifts, [*partition_by, "shift_week"], order_by, places)


def build_weekly_report(shifts: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return each week's highest-earning shifts with all their measures."""
    return rank_shifts(shifts, places=places).selectExpr(
        "shift_week",
        "row_num",
        "shift_id",
        "taxi_id",
        "lo",
        "shift_total",
        "shift_fare",
        "shift_tolls",
        "shift_tips",
        "shift_extras",
        "shift_miles",
        "double(shift_seconds) AS shift_seconds",
        "double(trip_count) AS trip_count",
    )


def build_company_report(trips: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top shifts per company and week.

    Each shift is attributed to the most frequent company among its paid trips.
    """
    premerged = premerge_ranges(
        with_range_and_measures(trips),
        [*TAXI_KEY, "company"],
        EARNINGS_MEASURES,
        SHIFT_GAP,
    )
    company_sort_key = expr(
        "IF(trip_count > 0 AND company IS NOT NULL, struct(-trip_count, company), NULL)"
    )
    shifts = (
        label_islands(premerged, TAXI_KEY)
        .groupBy(*TAXI_KEY, col("island_lo").alias("lo"), "company")
        .agg(*measure_aggregates(EARNINGS_MEASURES))
        .groupBy(*TAXI_KEY, "lo")
        .agg(
            F.min(company_sort_key)["company"].alias("company"),
            *measure_aggregates(EARNINGS_MEASURES),
        )
        .filter("company IS NOT NULL")
    )
    ranked = rank_shifts(shifts, ["company"], places)
    return ranked.select(
        "company", "shift_week", "row_num", *TAXI_KEY, "lo", *EARNINGS_MEASURES
    )


def find_revised_ranks(
    trips: DataFrame, published_at: datetime, places: int = TOP_N
) -> DataFrame:
    """Return the ranks changed by later loads, for the weeks reported at ``published_at``.

    Both report versions are computed in one pass: pre-merged ranges of the trips loaded before
    publication are exploded into both.
    """
    ranges = with_range_and_measures(trips).withColumn(
        "is_early", loaded_before(published_at)
    )
    versioned_ranges = (
        premerge_ranges(ranges, [*TAXI_KEY, "is_early"], EARNINGS_MEASURES, SHIFT_GAP)
        .repartition(*TAXI_KEY)
        .selectExpr(
            "*", "explode(IF(is_early, array('old', 'new'), array('new'))) AS edition"
        )
    )
    shifts = merge_into_islands(
        versioned_ranges, [*TAXI_KEY, "edition"], EARNINGS_MEASURES
    ).filter(is_shift())
    compared_columns = {"taxi_id": "taxi_id", "lo": "lo", "total": "shift_total"}
    pivot_exprs = [
        F.max(when(col("edition") == version, col(column))).alias(f"{version}_{name}")
        for version in ("old", "new")
        for name, column in compared_columns.items()
    ]
    return (
        rank_shifts(shifts, ["edition"], places)
        .groupBy("shift_week", "row_num")
        .agg(*pivot_exprs)
        .withColumn(
            "was_published", count("old_lo").over(Window.partitionBy("shift_week")) > 0
        )
        .filter(
            col("was_published")
            & (_report_row_struct("old") != _report_row_struct("new"))
        )
        .drop("was_published")
    )


def _report_row_struct(version: str) -> Column:
    """Wrap one report version's columns in a struct for null-safe comparison."""
    return struct(
        f"{version}_taxi_id", f"{version}_lo", round_to_cents(f"{version}_total")
    )
