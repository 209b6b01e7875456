"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from shiftline.plans.network.sql import TRACT_MOVES
from shiftline.plans.shifts.model import build_shifts
from shiftline.plans.shifts.sql import SHIFTS, TRIPS_IN_SHIFTS
from shiftline.plans.sketches import queries
from shiftline.plans.sketches.distinct import estimate_active_taxis, add_to_sketches
from shiftline.plans.sketches.estimates import (
    QUANTILES,
    draw_audit_sample,
    find_frequent_routes,
)
from shiftline.plans.sketches.sql import ACTIVE_TAXIS, ROLLING_FLEET, STAGED_KEYS_STORED
from shiftline.sources.datasets import read_trips
from tests.compare import run_sql, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.approx_active_taxis, ACTIVE_TAXIS),
        (queries.approx_rolling_taxis, ROLLING_FLEET),
    ],
    ids=["active", "rolling"],
)
def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir, query, sql):
    assert collect_sorted_tuples(query(spark, data_dir)) == collect_sorted_tuples(
        run_sql(sql, data_dir)
    )


def test_incremental_loads_merge_into_high_cardinality_sketches(spark, warehouse):
    for first_taxi_id in (0, 100_000):
        trips = spark.range(first_taxi_id, first_taxi_id + 200_000).selectExpr(
            "string(id) AS taxi_id",
            "TIMESTAMP_NTZ '2024-12-02' AS trip_start",
            "int(id % 3) AS pickup_community_area",
        )
        sketches = add_to_sketches(warehouse, trips)
    overall = estimate_active_taxis(sketches).filter("grain = 'all'").first()
    assert (overall.n_trips, overall.approx_taxis) == (
        400_000,
        pytest.approx(300_000, rel=0.04),
    )
    assert sketches.filter("length(taxis) > 70000").isEmpty()


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    totals_by_week = defaultdict(list)
    for shift_start, total in collect_sorted_tuples(
        run_sql(SHIFTS, data_dir), "lo", "shift_total"
    ):
        if math.isfinite(total):
            totals_by_week[
                shift_start.date() - timedelta(days=shift_start.weekday())
            ].append(round(total, 2))
    for week, n_shifts, *estimates in collect_sorted_tuples(
        queries.approx_shift_quantiles(spark, data_dir)
    ):
        totals = np.array(totals_by_week.pop(week.date()))
        assert n_shifts == len(totals)
        for fraction, estimate in zip(QUANTILES.values(), estimates):
            assert np.mean(totals <= round(estimate, 2)) >= fraction - 0.005
            assert np.mean(totals < round(estimate, 2)) <= fraction + 0.005
    assert not totals_by_week


def test_frequent_routes_are_exact_within_sketch_capacity(spark, data_dir):
    routes = collect_sorted_tuples(run_sql(TRACT_MOVES, data_dir))
    total_trips = sum(n for *_, n in routes)
    expected = [
        (*route, n, total_trips) for *route, n in routes if n * 1000 >= total_trips
    ]
    assert (
        collect_sorted_tuples(queries.approx_heavy_routes(spark, data_dir)) == expected
    )


def test_frequent_routes_are_found_when_sketch_capacity_is_exceeded(spark):
    route_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 ELSE id END"
    trips = spark.range(999_000).selectExpr(
        f"{route_expr} AS pickup_census_tract", "0L AS dropoff_census_tract"
    )
    actual = dict(
        collect_sorted_tuples(
            find_frequent_routes(trips), "pickup_tract", "approx_trips"
        )
    )
    assert actual == pytest.approx({-1: 333_000, -2: 1000}, abs=199)


def test_known_trip_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    actual = collect_sorted_tuples(queries.approx_known_trip_screen(spark, data_dir))
    expected = collect_sorted_tuples(run_sql(STAGED_KEYS_STORED, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    flagged, stored = (
        {row[2:4] for row in rows if row[4]} for rows in (actual, expected)
    )
    assert stored <= flagged
    assert len(flagged - stored) <= max(
        10, 0.02 * len({row[2:4] for row in expected} - stored)
    )


def test_audit_sample_is_deterministic_with_complete_shifts_and_expected_size(
    spark, data_dir
):
    columns = ("taxi_id", "lo", "hi", "trip_id", "trip_start")
    assigned_trips = [
        row
        for row in collect_sorted_tuples(run_sql(TRIPS_IN_SHIFTS, data_dir), *columns)
        if row[1]
    ]
    sample = collect_sorted_tuples(
        queries.sample_shifts_for_audit(spark, data_dir), *columns
    )
    sampled_shifts = {row[:2] for row in sample}
    n_shifts = len({row[:2] for row in assigned_trips})
    assert sample == [row for row in assigned_trips if row[:2] in sampled_shifts]
    assert abs(len(sampled_shifts) - 0.05 * n_shifts) <= math.sqrt(n_shifts)
    shuffled = read_trips(spark, data_dir).repartition(5)
    assert (
        collect_sorted_tuples(
            draw_audit_sample(build_shifts(shuffled), shuffled), *columns
        )
        == sample
    )
