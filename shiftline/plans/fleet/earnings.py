"""Earnings aggregations by shift, taxi and company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    hour,
    lag,
    lit,
    try_divide,
    weekday,
    when,
)

from shiftline.functions.numbers import is_finite, sum_or_zero, round_to_cents
from shiftline.functions.times import WEEK, week_start
from shiftline.functions.windows import ordered_window
from shiftline.operators.intervals import (
    label_islands,
    premerge_ranges,
    measure_aggregates,
)
from shiftline.operators.ranking import exact_percentiles, rank_descending
from shiftline.plans.shifts.model import (
    MEASURES,
    SHIFT_GAP,
    TAXI_KEY,
    qualifies,
    with_range_and_measures,
)
from shiftline.sources.scratch import materialize

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def weekly_earnings(shifts: DataFrame) -> DataFrame:
    """Compute each taxi's weekly earnings, rank within the week and previous week's total."""
    weekly_totals = shifts.groupBy(*TAXI_KEY, week_start("lo").alias("shift_week")).agg(
        count("*").alias("n_shifts"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("shift_total").alias("week_total"),
        F.max("shift_total").alias("best_total"),
    )
    taxi_window = ordered_window(TAXI_KEY, ["shift_week"])
    is_consecutive = lag("shift_week").over(taxi_window) + WEEK == col("shift_week")
    with_previous = weekly_totals.withColumns(
        {
            "previous_total": when(is_consecutive, lag("week_total").over(taxi_window)),
            "in_cents": round_to_cents("week_total"),
        }
    )
    ranked = rank_descending(
        materialize(with_previous), ["shift_week"], "in_cents", "week_rank"
    )
    return ranked.select(*weekly_totals.columns, "week_rank", "previous_total")


def earnings_by_start(shifts: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of shift totals by start weekday and hour."""
    group_columns = {"start_weekday": weekday("lo") + 1, "start_hour": hour("lo")}
    finite_shifts = shifts.filter(is_finite("shift_total")).withColumns(group_columns)
    stats = exact_percentiles(
        finite_shifts, [*group_columns], "shift_total", PERCENTILES
    )
    return stats.withColumnsRenamed(
        {"n_values": "n_shifts", "mean_value": "mean_total"}
    )


def payment_rollup(trips: DataFrame) -> DataFrame:
    """Roll up revenue and tips by week, company and payment type, with subtotals per ``depth``.

    Trips are pre-aggregated per taxi, so the rollup replicates only those rows to each level.
    """
    dimensions = ["trip_week", "company", "payment_type"]
    sums = measure_aggregates(
        dict.fromkeys(("n_trips", "fares", "tips", "total"), "sum")
    )
    depth = (len(dimensions) - bit_count(grouping_id())).cast("int")
    return (
        trips.filter(qualifies())
        .withColumns({"trip_week": week_start("trip_start"), "n_trips": lit(1)})
        .withColumnsRenamed({"fare": "fares", "trip_total": "total"})
        .groupBy(*dimensions, *TAXI_KEY)
        .agg(*sums)
        .rollup(*dimensions)
        .agg(depth.alias("depth"), count_distinct("taxi_id").alias("n_taxis"), *sums)
        .select("depth", *dimensions, "n_trips", "n_taxis", "fares", "tips", "total")
        .withColumn("tip_rate", try_divide("tips", "fares"))
    )


def reconcile_revenue(trips: DataFrame) -> DataFrame:
    """Reconcile each week's trip revenue with its shift revenue.

    Differences come from non-qualifying trips and from shifts that cross a week boundary.
    """
    ranges = with_range_and_measures(trips).withColumns(
        {"n_trips": lit(1), "excluded_total": when(~qualifies(), col("trip_total"))}
    )
    measures = {
        **MEASURES,
        "n_trips": "sum",
        "trip_total": "sum",
        "excluded_total": "sum",
    }
    # Trips in a pre-merged range start in the same clock hour, and therefore in the same week.
    week_pair_totals = (
        label_islands(premerge_ranges(ranges, TAXI_KEY, measures, SHIFT_GAP), TAXI_KEY)
        .groupBy(
            week_start("lo").alias("trip_week"),
            week_start("island_lo").alias("shift_week"),
        )
        .agg(*measure_aggregates(measures))
    )
    is_trip_week = expr("week_start = trip_week")
    is_shift_week = expr("week_start = shift_week")
    distinct_weeks = array_distinct(array("trip_week", "shift_week"))
    return (
        week_pair_totals.withColumn("week_start", explode(distinct_weeks))
        .groupBy("week_start")
        .agg(
            sum_or_zero("n_trips", is_trip_week).alias("n_trips"),
            sum_or_zero(expr("n_trips - trip_count"), is_trip_week).alias("n_excluded"),
            sum_or_zero("trip_total", is_trip_week).alias("trips_total"),
            sum_or_zero("excluded_total", is_trip_week).alias("excluded_total"),
            sum_or_zero("shift_total", ~is_shift_week).alias("carried_out"),
            sum_or_zero("shift_total", ~is_trip_week).alias("carried_in"),
            sum_or_zero("shift_total", is_shift_week).alias("shifts_total"),
        )
    )
