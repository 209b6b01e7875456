"""Count overlapping ranges with a sweep-line algorithm, avoiding a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    min_by,
    struct,
)

from shiftline.functions.ranges import days_spanned
from shiftline.functions.times import DAY, HOUR, time_bucket
from shiftline.operators.intervals import BOUNDS
from shiftline.operators.ordered import MAX_SLICE_ROWS, running_sums, slice_by_day
from shiftline.schemas import TIMESTAMP


def split_at_midnight(ranges: DataFrame) -> DataFrame:
    """Split each range into one row per calendar ``day``, dropping empty segments."""
    midnight = col("day").cast(TIMESTAMP)
    return (
        ranges.withColumn("day", explode(days_spanned(BOUNDS)))
        .withColumn("day", date_from_unix_date("day"))
        .withColumns(
            {"lo": greatest("lo", midnight), "hi": least("hi", midnight + DAY)}
        )
        .filter("lo < hi")
    )


def count_overlaps(
    ranges: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    max_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Count the other ranges with the same key that overlap each non-empty range.

    ``n_overlaps`` is the number of ranges that start before this one ends, minus those that have
    ended by its start, minus one for itself. ``id_columns`` distinguishes ranges with equal bounds.
    """
    range_key = [*keys, *id_columns, *BOUNDS]
    events = ranges.filter("lo < hi").selectExpr(
        *range_key, "stack(2, lo, 1, 0, hi, 0, 1) AS (instant, begun, ended)"
    )
    # On timestamp ties, sort end events first so that adjacent ranges do not count as overlapping.
    order_by = ["instant", "begun"]
    sliced = slice_by_day(events, keys, [*order_by, *id_columns], max_rows)
    return (
        running_sums(sliced, keys, order_by, ["begun", "ended"])
        .groupBy(*range_key)
        .agg(expr("sum(ended * begun_before - begun * ended_before) - 1 AS n_overlaps"))
    )


def daily_peak_concurrency(ranges: DataFrame) -> DataFrame:
    """Return each day's maximum concurrency (``peak``) and when it first occurs (``peak_at``)."""
    deltas = (
        split_at_midnight(ranges)
        .selectExpr("day", "stack(2, lo, 1, hi, -1) AS (instant, step)")
        .groupBy("day", "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("slice", time_bucket("instant", HOUR))
    )
    concurrency = expr("step_before + step")
    return (
        running_sums(deltas, ["day"], ["instant"], ["step"])
        .groupBy("day")
        .agg(
            F.max(concurrency).alias("peak"),
            min_by("instant", struct(-concurrency, "instant")).alias("peak_at"),
        )
    )
