"""Tests for keyed and ordered row operators, checked against plain Python implementations."""

import math
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftline.operators import bloom
from shiftline.operators.keyed import (
    insert_ignore,
    merge_upsert,
    find_duplicate_candidates,
)
from shiftline.operators.ordered import (
    label_runs,
    running_max,
    running_sums,
    slice_by_day,
    with_position,
)
from shiftline.operators.ranking import exact_percentiles, rank_descending
from shiftline.schemas import TIMESTAMP
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.rows import at_hour, create_df

EVENT_COLUMNS = {"key": "string", "moment": TIMESTAMP, "no": "int", "value": "int"}
ORDER = ["moment", "no"]
PAIR_COLUMNS = {"key": "string", "value": "double"}


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted, skewed events, a third of which share the same key and timestamp."""
    rng = Random(1)
    key_times = [("heavy", at_hour(30))] * 100
    key_times += [
        (rng.choice(["heavy", "a", ""]), at_hour(rng.randrange(200)))
        for _ in range(200)
    ]
    return sorted(
        (*key_time, i, rng.choice([1, 1, 1, 2, -7]))
        for i, key_time in enumerate(key_times)
    )


@pytest.fixture(scope="module", params=[20, 1000])
def sliced(request, spark, events):
    return slice_by_day(
        create_df(spark, events, EVENT_COLUMNS), ["key"], ORDER, max_rows=request.param
    )


def group_by_key(events: list[tuple]) -> dict[str, list[tuple]]:
    return {
        key: list(rows) for key, rows in groupby(events, key=lambda event: event[0])
    }


def test_slice_by_day_splits_rows_with_same_timestamp(spark, events):
    sliced_df = slice_by_day(
        create_df(spark, events, EVENT_COLUMNS), ["key"], ORDER, max_rows=20
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] <= 20
    )


def test_running_aggregates_span_slices(sliced, events):
    sums, maxima = [], []
    for rows in group_by_key(events).values():
        values = [value for *_, value in rows]
        for position, (_, _, event_no, _) in enumerate(rows):
            sums.append((event_no, sum(values[:position]), sum(values)))
            maxima.append((event_no, max(values[:position], default=None)))
    sums_df = running_sums(sliced, ["key"], ORDER, ["value"])
    assert_rows_equal(
        collect_sorted_tuples(sums_df, "no", "value_before", "value_total"), sums
    )
    assert_rows_equal(
        collect_sorted_tuples(
            running_max(sliced, ["key"], ORDER, "value"), "no", "value_before"
        ),
        maxima,
    )


def test_label_runs_merges_runs_across_slices(sliced, events):
    expected = []
    for key, rows in group_by_key(events).items():
        runs = [list(run) for _, run in groupby(rows, key=lambda event: event[3])]
        run_starts = [run[0][1] for run in runs] + [None]
        for run_no, run in enumerate(runs, 1):
            expected.append(
                (
                    key,
                    run_no,
                    run[0][3],
                    len(run),
                    run_starts[run_no - 1],
                    run_starts[run_no],
                )
            )
    assert (
        collect_sorted_tuples(label_runs(sliced, ["key"], ORDER, "value")) == expected
    )


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "299999 - id AS wanted", "sha2(string(id), 256) AS pad"
    )
    numbered_df = with_position(df, ["wanted"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter("position = wanted").count() == 300_000


def test_insert_ignore_skips_existing_keys_and_later_duplicates(spark):
    df = create_df(
        spark, [("a", 2), ("a", 1), ("A", 3), ("", 4), ("b", 5)], PAIR_COLUMNS
    )
    inserted_df = insert_ignore(
        df, create_df(spark, [("b", 0)], PAIR_COLUMNS), ["key"], ["value"]
    )
    assert collect_sorted_tuples(inserted_df) == [("", 4), ("A", 3), ("a", 1)]


def test_merge_upsert_updates_matches_and_inserts_new_keys(spark):
    target_df = create_df(spark, [("a", 1), ("b", 2)], PAIR_COLUMNS)
    merged_df = merge_upsert(
        target_df, create_df(spark, [("b", None), ("c", 3)], PAIR_COLUMNS), ["key"]
    )
    assert collect_sorted_tuples(merged_df) == [("a", 1), ("b", None), ("c", 3)]


def test_duplicate_candidates_include_nulls_and_nan(spark):
    duplicates = [
        ("a", None),
        ("a", None),
        ("b", math.nan),
        ("b", math.nan),
        ("c", 0.0),
        ("c", -0.0),
    ]
    df = create_df(spark, [*duplicates, ("a", 1), ("d", None)], PAIR_COLUMNS)
    assert_rows_equal(
        collect_sorted_tuples(find_duplicate_candidates(df, [*PAIR_COLUMNS])),
        duplicates,
    )


def test_ties_share_rank_and_nan_ranks_first(spark):
    ranks = [
        (math.nan, 1),
        (math.inf, 2),
        (5.01, 3),
        (5.0, 4),
        (5.0, 4),
        (0.0, 6),
        (-300.0, 7),
    ]
    df = create_df(spark, [("a", value) for value, _ in ranks], PAIR_COLUMNS)
    assert_rows_equal(
        collect_sorted_tuples(
            rank_descending(df, ["key"], "value", "rank"), "value", "rank"
        ),
        ranks,
    )


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_percentiles_match_numpy(spark, method):
    rng = Random(2)
    fractions = {"least": 0.0, "p25": 0.25, "p50": 0.5, "most": 1.0}
    groups = {
        str(n): [round(rng.gauss(0, 40)) / 4 for _ in range(n)] for n in (1, 2, 7, 500)
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in [*groups[key], None]],
        PAIR_COLUMNS,
    )
    expected = [
        (key, *np.quantile(values, [*fractions.values()], method=method).tolist())
        for key, values in groups.items()
    ]
    actual_df = exact_percentiles(
        df, ["key"], "value", fractions, interpolate=method == "linear"
    )
    assert_rows_equal(collect_sorted_tuples(actual_df, "key", *fractions), expected)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom.bloom_prefilter(
        spark.range(100_000), spark.range(5000), ["id"], 5000
    )
    n_matches, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert n_matches == 5000
    assert n_false_positives < 950


def test_bloom_prefilter_is_skipped_when_too_large_to_broadcast(spark):
    df = spark.range(10)
    n_keys = bloom.MAX_BROADCAST_WORDS * bloom.KEYS_PER_WORD
    assert bloom.bloom_prefilter(df, spark.range(n_keys), ["id"], n_keys) is df
