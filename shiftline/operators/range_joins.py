"""Range joins against islands: disjoint time ranges per key, in the columns ``lo`` and ``hi``.

The day is part of every join key. This spreads a hot key over many tasks, and each row is
compared only with the few islands that overlap its day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, explode, greatest, isnotnull

from shiftline.functions.ranges import days_spanned, range_contains, overlaps
from shiftline.functions.times import day_number
from shiftline.operators.intervals import BOUNDS


def containment_join(
    df: DataFrame,
    islands: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the island with the same key that contains its ``timestamp_col``.

    For ``how="left_semi"`` and ``"left_anti"``, ``df`` may have its own ``lo`` and ``hi`` columns.
    """
    bounds = ("_island_lo", "_island_hi")
    daily_islands = _explode_by_day(
        islands.withColumnsRenamed(dict(zip(BOUNDS, bounds))), keys, bounds
    )
    joined = _join_by_day(
        df,
        daily_islands,
        keys,
        day_number(timestamp_col),
        range_contains(bounds, timestamp_col),
        how,
    )
    return joined.withColumnsRenamed(dict(zip(bounds, BOUNDS)))


def overlap_join(
    islands: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join each island to the rows of ``ranges`` with the same key whose ``bounds`` overlap it.

    With ``how="left"``, an unmatched island appears once, with nulls on the right side.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an overlap join is 'inner' or 'left', not {how!r}")
    day = col("_day")
    # A pair matches on every day both ranges span; keep only the first to avoid duplicates.
    first_shared_day = day_number(greatest("lo", bounds[0]))
    pairs = _join_by_day(
        islands.withColumn("_day", explode(days_spanned(BOUNDS))),
        _explode_by_day(ranges, keys, bounds),
        keys,
        day,
        overlaps(BOUNDS, bounds) & (day == first_shared_day),
        how,
    )
    if how == "left":
        n_matches = count(bounds[0]).over(Window.partitionBy(*keys, "lo"))
        is_unmatched_first_day = (col("_partners") == 0) & (day == day_number("lo"))
        pairs = pairs.withColumn("_partners", n_matches).filter(
            isnotnull(bounds[0]) | is_unmatched_first_day
        )
    return pairs.drop("_day", "_partners")


def _explode_by_day(
    ranges: DataFrame, keys: Sequence[str], bounds: tuple[str, str]
) -> DataFrame:
    """Explode each range into one row per day spanned, prefixing join keys to avoid ambiguity."""
    renamed = ranges.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    return renamed.withColumn("_other_day", explode(days_spanned(bounds)))


def _join_by_day(
    df: DataFrame,
    daily_ranges: DataFrame,
    keys: Sequence[str],
    day: Column,
    condition: Column,
    how: str,
) -> DataFrame:
    key_conditions = [col(key) == col(f"_other_{key}") for key in keys]
    joined = df.join(
        daily_ranges, [*key_conditions, day == col("_other_day"), condition], how
    )
    return joined.drop("_other_day", *(f"_other_{key}" for key in keys))
