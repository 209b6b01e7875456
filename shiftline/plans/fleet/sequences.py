"""Derive deadhead miles and company history from each taxi's ordered trips."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    last,
    max_by,
    min_by,
    row_number,
    struct,
    trim,
    when,
)

from shiftline.functions.geo import great_circle_miles
from shiftline.functions.numbers import is_finite, sum_or_zero
from shiftline.functions.text import ascii_upper
from shiftline.functions.windows import ordered_window, preceding_rows_window
from shiftline.operators.intervals import range_merge_aggregates, label_islands
from shiftline.operators.ordered import MAX_SLICE_ROWS, label_runs, slice_by_day
from shiftline.plans.shifts.model import TAXI_KEY, with_range
from shiftline.plans.shifts.placement import TAXI_SLICE_KEY, slice_trips
from shiftline.schemas import DROPOFF_COORDINATES, PICKUP_COORDINATES, TRIP_ORDER


def deadhead(trips: DataFrame, max_rows: int = MAX_SLICE_ROWS) -> DataFrame:
    """Sum the great-circle miles from each paid dropoff to the next paid pickup, per shift.

    A shift's trips within each slice are first aggregated into one segment, from first pickup to
    last dropoff. The legs between segments are then computed the same way.
    """
    segments = label_islands(_aggregate_shift_segments(trips, max_rows), TAXI_KEY)
    return (
        _with_deadhead_miles(
            segments, preceding_rows_window(TAXI_KEY, ["island_lo", "slice"])
        )
        .groupBy(*TAXI_KEY, col("island_lo").alias("lo"))
        .agg(
            (F.sum("trip_count") - 1).alias("n_legs"),
            (F.sum("inner_legs") + count("leg")).alias("n_known"),
            (F.sum("inner_miles") + sum_or_zero("leg")).alias("empty_miles"),
            F.sum("paid_miles").alias("paid_miles"),
        )
        .filter("n_legs >= 0")
    )


def _aggregate_shift_segments(trips: DataFrame, max_rows: int) -> DataFrame:
    """Aggregate to one row per island and slice, summing the legs between its paid trips."""
    is_paid = col("qualifies")
    df = with_range(
        slice_trips(
            trips, ["trip_miles", *PICKUP_COORDINATES, *DROPOFF_COORDINATES], max_rows
        )
    )
    df = label_islands(
        df.withColumn("trip_count", is_paid.cast("int")), TAXI_SLICE_KEY, TRIP_ORDER
    )
    return (
        _with_deadhead_miles(df, preceding_rows_window(TAXI_SLICE_KEY, TRIP_ORDER))
        .withColumn(
            "turn",
            when(
                is_paid, row_number().over(ordered_window(TAXI_SLICE_KEY, TRIP_ORDER))
            ),
        )
        .groupBy(*TAXI_SLICE_KEY, "island_lo")
        .agg(
            *range_merge_aggregates({"trip_count": "sum"}),
            *(min_by(name, "turn").alias(name) for name in PICKUP_COORDINATES),
            *(max_by(name, "turn").alias(name) for name in DROPOFF_COORDINATES),
            count("leg").alias("inner_legs"),
            sum_or_zero("leg").alias("inner_miles"),
            sum_or_zero("trip_miles", is_paid).alias("paid_miles"),
        )
    )


def _with_deadhead_miles(df: DataFrame, preceding_window: WindowSpec) -> DataFrame:
    """Add ``leg``: miles to each paid row from the previous one in its island, null if unknown."""
    is_paid = col("trip_count") > 0
    previous_dropoff = last(
        when(is_paid, struct("island_lo", *DROPOFF_COORDINATES)), True
    ).over(preceding_window)
    origin = tuple(f"previous.{name}" for name in DROPOFF_COORDINATES)
    is_valid_leg = (
        is_paid
        & expr("previous.island_lo = island_lo")
        & is_finite(*origin, *PICKUP_COORDINATES)
    )
    leg_miles = when(is_valid_leg, great_circle_miles(origin, PICKUP_COORDINATES))
    return df.withColumn("previous", previous_dropoff).withColumn("leg", leg_miles)


def normalized_company_name() -> Column:
    """Return the company name with surrounding spaces trimmed and ASCII letters uppercased."""
    return ascii_upper(trim("company"))


def company_history(trips: DataFrame, max_rows: int = MAX_SLICE_ROWS) -> DataFrame:
    """Build each taxi's company history with validity periods (SCD Type 2)."""
    df = trips.filter("trim(company) != ''").select(*TAXI_KEY, *TRIP_ORDER, "company")
    sliced = slice_by_day(
        df.withColumn("company", normalized_company_name()),
        TAXI_KEY,
        TRIP_ORDER,
        max_rows,
    )
    renames = {"n_rows": "n_trips", "begins": "valid_from", "ends": "valid_to"}
    return label_runs(sliced, TAXI_KEY, TRIP_ORDER, "company").withColumnsRenamed(
        renames
    )
