"""Merge half-open time ranges in the columns ``lo`` and ``hi`` into islands (gaps and islands).

Merging needs each key's ranges in time order, and a hot key may hold a third of all rows. Ranges
known to share an island are therefore *pre-merged* by a regular aggregation, whose map-side
combine spreads a hot key over all tasks. The remaining rows per key are bounded by the time
span (24 rows a day for ranges of an hour or more), regardless of the input row count.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, when

from shiftline.functions.columns import as_column
from shiftline.functions.ranges import Range, overlaps
from shiftline.functions.times import time_bucket_start, time_bucket, timestamp
from shiftline.functions.windows import ordered_window, preceding_rows_window
from shiftline.operators.stacking import union_all
from shiftline.sources.scratch import materialize

# Column name -> aggregate function: "sum", "min" or "max".
Measures = Mapping[str, str]

BOUNDS = ("lo", "hi")

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_ANCHOR_GRANULARITIES = (
    timedelta(minutes=15),
    timedelta(minutes=1),
    timedelta(seconds=1),
)
_INITIAL_MARGIN = timedelta(days=2)
_MARGIN_GROWTH_FACTOR = 8


def measure_aggregates(measures: Measures) -> list[Column]:
    """Build the aggregate expressions for ``measures``, each aliased to its column name."""
    return [_measure_aggregate(name, function) for name, function in measures.items()]


@cache
def _measure_aggregate(name: str, function: str) -> Column:
    return _AGGREGATES[function](name).alias(name)


def range_merge_aggregates(measures: Measures) -> list[Column]:
    """Build the aggregate expressions that merge a group of ranges and their ``measures``."""
    return measure_aggregates({"lo": "min", "hi": "max", **measures})


def range_anchor(bounds: Range) -> Column:
    """Return a timestamp in ``[lo, hi]`` aligned to the coarsest possible granularity.

    Ranges with the same anchor overlap or are adjacent. Only sub-second ranges can have an
    unaligned anchor.
    """
    lo, hi = map(as_column, bounds)
    next_boundaries = (
        time_bucket_start(time_bucket(lo, width) + 1, width)
        for width in _ANCHOR_GRANULARITIES
    )
    return coalesce(
        *(when(boundary <= hi, boundary) for boundary in next_boundaries), lo
    )


def premerge_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    min_length: timedelta | None = None,
) -> DataFrame:
    """Merge ranges that are guaranteed to overlap or be adjacent, without sorting.

    If no range is shorter than ``min_length``, all that start in one bucket of that width overlap.
    """
    bucket = time_bucket("lo", min_length) if min_length else range_anchor(BOUNDS)
    return (
        ranges.groupBy(*keys, bucket.alias("_cell"))
        .agg(*range_merge_aggregates(measures))
        .drop("_cell")
    )


def label_islands(
    ranges: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("lo",)
) -> DataFrame:
    """Add ``island_lo``, the start of each row's island of overlapping or adjacent ranges.

    Each key is sorted in a single task, so ``ranges`` must be pre-merged or have few rows per key.
    ``lo`` must be non-decreasing when sorted by ``order_by``.
    """
    max_preceding_hi = F.max("hi").over(preceding_rows_window(keys, order_by))
    island_start = expr("IF(lo <= _reach, NULL, lo)")
    return (
        ranges.withColumn("_reach", max_preceding_hi)
        .withColumn(
            "island_lo", F.max(island_start).over(ordered_window(keys, order_by))
        )
        .drop("_reach")
    )


def merge_into_islands(
    premerged: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge pre-merged ranges, or the output of an earlier merge, into islands."""
    labelled = label_islands(premerged, keys)
    return (
        labelled.groupBy(*keys, "island_lo")
        .agg(*range_merge_aggregates(measures))
        .drop("island_lo")
    )


def interval_islands(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    min_length: timedelta | None = None,
) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges into one row per island, with its measures."""
    return merge_into_islands(
        premerge_ranges(ranges, keys, measures, min_length), keys, measures
    )


def find_overlapping_islands(
    load_ranges: Callable[[timedelta], DataFrame],
    keys: Sequence[str],
    start: datetime,
    end: datetime,
    min_length: timedelta | None = None,
) -> DataFrame:
    """Return the full bounds of the islands that overlap ``[start, end)``.

    ``load_ranges`` must return at least the ranges within the given margin of that period. The
    margin is widened only for keys whose islands extend beyond it.
    """
    lo, hi = map(col, BOUNDS)
    period = (timestamp(start), timestamp(end))
    margin = _INITIAL_MARGIN
    complete = []
    ranges = load_ranges(_INITIAL_MARGIN)
    while True:
        scan_start = period[0] - margin
        scan_end = period[1] + margin
        exceeds_margin = bool_or((lo < scan_start) | (hi > scan_end)).over(
            Window.partitionBy(*keys)
        )
        islands = materialize(
            interval_islands(
                ranges.filter((hi >= scan_start) & (lo <= scan_end)),
                keys,
                {},
                min_length,
            )
            .filter(overlaps(BOUNDS, period))
            .withColumn("_runs_out", exceeds_margin)
        )
        complete.append(islands.filter("NOT _runs_out").drop("_runs_out"))
        incomplete = islands.filter("_runs_out")
        if incomplete.isEmpty():
            return union_all(*complete)
        margin *= _MARGIN_GROWTH_FACTOR
        ranges = load_ranges(margin).join(incomplete, list(keys), "left_semi")
