"""Test time range operators against brute-force references on random ranges with key skew."""

from datetime import datetime, time, timedelta
from random import Random

import pytest
from pyspark.sql.functions import lit

from shiftline.functions.times import DAY, HOUR, TICK
from shiftline.operators.intervals import (
    interval_islands,
    find_overlapping_islands,
    premerge_ranges,
)
from shiftline.operators.range_joins import containment_join, overlap_join
from shiftline.operators.sweeps import count_overlaps, daily_peak_concurrency
from shiftline.schemas import TIMESTAMP
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.rows import at_hour, create_df

RANGE_COLUMNS = {"key": "string", "lo": TIMESTAMP, "hi": TIMESTAMP}


def random_ranges(seed: int, padding: timedelta = timedelta()) -> list[tuple]:
    rng, ranges = Random(seed), []
    for _ in range(250):
        lo = at_hour(rng.randrange(500) / 2) + rng.choice([0, 0, 0, 1]) * TICK
        length = rng.choice(
            [0 * TICK, TICK, HOUR / 100, HOUR / 2, HOUR] * 8 + [2 * DAY]
        )
        ranges.append(
            (rng.choice(["heavy", "heavy", "", "a", "A"]), lo, lo + length + padding)
        )
    return ranges + ranges[:30]


def reference_merge_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent ranges into (key, lo, hi, range count) islands."""
    islands = []
    for key, lo, hi in sorted(ranges):
        if islands and islands[-1][0] == key and lo <= islands[-1][2]:
            _, island_lo, island_hi, n_ranges = islands.pop()
            islands.append((key, island_lo, max(island_hi, hi), n_ranges + 1))
        else:
            islands.append((key, lo, hi, 1))
    return islands


def reference_island_bounds(ranges: list[tuple]) -> list[tuple]:
    return [island[:3] for island in reference_merge_ranges(ranges)]


@pytest.mark.parametrize("min_length", [None, HOUR])
def test_interval_islands_merges_overlapping_and_adjacent_ranges(spark, min_length):
    ranges = random_ranges(1, min_length or timedelta())
    ranges_df = create_df(spark, ranges, RANGE_COLUMNS).withColumn("n", lit(1))
    islands_df = interval_islands(ranges_df, ["key"], {"n": "sum"}, min_length)
    assert collect_sorted_tuples(islands_df) == reference_merge_ranges(ranges)


@pytest.mark.parametrize(("min_length", "most_rows"), [(HOUR, 24), (None, 96)])
def test_premerge_reduces_skewed_key_to_one_row_per_time_bucket(
    spark, min_length, most_rows
):
    start_expr = "TIMESTAMP_NTZ '2024-12-02' + id * INTERVAL 1 SECOND AS lo"
    one_day_df = spark.range(86_400).selectExpr(
        "'heavy' AS key", start_expr, "lo + INTERVAL 1 HOUR AS hi"
    )
    assert premerge_ranges(one_day_df, ["key"], {}, min_length).count() == most_rows


def test_islands_overlapping_period_are_not_truncated(spark):
    chain = [
        ("chain", at_hour(24 * day), at_hour(24 * day + 24)) for day in range(-200, 200)
    ]
    ranges = random_ranges(2) + chain
    start = at_hour(100)
    end = at_hour(120)
    expected = [
        (key, lo, hi)
        for key, lo, hi in reference_island_bounds(ranges)
        if lo < end and hi > start
    ]
    ranges_df = create_df(spark, ranges, RANGE_COLUMNS)
    assert (
        collect_sorted_tuples(
            find_overlapping_islands(lambda _margin: ranges_df, ["key"], start, end)
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_overlap_join_returns_each_pair_once(spark, how):
    islands = reference_island_bounds(random_ranges(3, HOUR))
    right_ranges = random_ranges(4, HOUR)
    expected = []
    for key, lo, hi in islands:
        matches = [
            (a, b)
            for right_key, a, b in right_ranges
            if right_key == key and a < hi and lo < b
        ]
        null_padding = [(None, None)] if how == "left" else []
        expected += [(key, lo, hi, *match) for match in matches or null_padding]
    right_df = create_df(spark, right_ranges, RANGE_COLUMNS).toDF("key", "a", "b")
    joined_df = overlap_join(
        create_df(spark, islands, RANGE_COLUMNS), right_df, ["key"], ("a", "b"), how
    )
    assert_rows_equal(collect_sorted_tuples(joined_df), expected)


def test_containment_join_matches_each_timestamp_to_its_island(spark):
    islands = reference_island_bounds(random_ranges(5, HOUR))
    instants = [(key, lo) for key, lo, _ in random_ranges(6)]
    expected = [
        (key, instant, lo, hi)
        for key, instant in instants
        for island_key, lo, hi in islands
        if island_key == key and lo <= instant < hi
    ]
    instants_df = create_df(spark, instants, {"key": "string", "instant": TIMESTAMP})
    joined_df = containment_join(
        instants_df, create_df(spark, islands, RANGE_COLUMNS), ["key"], "instant"
    )
    assert_rows_equal(collect_sorted_tuples(joined_df), expected)


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_overlap_counts_are_exact_regardless_of_slice_size(spark, max_rows):
    ranges = [(row_id, *bounds) for row_id, bounds in enumerate(random_ranges(7))]
    non_empty_ranges = [
        (row_id, key, lo, hi) for row_id, key, lo, hi in ranges if lo < hi
    ]
    expected = [
        (
            row_id,
            sum(
                other_key == key and a < hi and lo < b
                for _, other_key, a, b in non_empty_ranges
            )
            - 1,
        )
        for row_id, key, lo, hi in non_empty_ranges
    ]
    ranges_df = create_df(spark, ranges, {"no": "int", **RANGE_COLUMNS})
    assert (
        collect_sorted_tuples(
            count_overlaps(ranges_df, ["key"], ["no"], max_rows), "no", "n_overlaps"
        )
        == expected
    )


def test_daily_peak_concurrency_includes_ranges_started_on_earlier_days(spark):
    ranges, peaks = random_ranges(8), {}
    instants = {lo for _, lo, _ in ranges} | {
        datetime.combine(hi, time()) for _, _, hi in ranges
    }
    for instant in sorted(instants | {at_hour(24 * day) for day in range(14)}):
        n_active = sum(lo <= instant < hi for _, lo, hi in ranges)
        if n_active > peaks.get(instant.date(), (0,))[0]:
            peaks[instant.date()] = (n_active, instant)
    expected = [(day, *peak) for day, peak in peaks.items()]
    assert (
        collect_sorted_tuples(
            daily_peak_concurrency(create_df(spark, ranges, RANGE_COLUMNS))
        )
        == expected
    )
