"""Tests that physical plans stay scalable and that slicing does not change results."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftline.plans.fleet import queries as fleet
from shiftline.plans.fleet.sequences import company_history, deadhead
from shiftline.plans.fleet.sql import COMPANY_HISTORY, DEADHEAD
from shiftline.plans.ingest.intake import stage_parquet
from shiftline.plans.ingest.loading import commit_load, load_batches, prepare_load
from shiftline.plans.network import queries as network
from shiftline.plans.quality import queries as quality
from shiftline.plans.reports import queries as reports
from shiftline.plans.reports.weekly import build_weekly_report
from shiftline.plans.shifts import queries as shifts
from shiftline.plans.shifts.model import build_shifts
from shiftline.plans.shifts.placement import assign_trips_to_sessions
from shiftline.plans.tables import TRIPS
from shiftline.sources.datasets import read_trips
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.rows import make_batch, make_trip, write_dataset

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition"
)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        fleet.company_payment_rollup,
        fleet.deadhead_per_shift,
        fleet.peak_concurrent_shifts,
        fleet.shift_earnings_by_start_hour,
        fleet.shift_gap_sensitivity,
        fleet.shift_utilization,
        network.area_flow_matrix,
        quality.overlapping_trip_counts,
        quality.staged_column_profile,
        reports.report_revisions,
        shifts.assign_trips_to_shifts,
        shifts.match_new_to_stored_shifts,
    ],
)
def test_query_plan_has_no_unscalable_operators(spark, small_dir, query):
    assert not re.findall(
        UNSCALABLE_PLAN_PATTERN, get_query_plan(query(spark, small_dir))
    )


def test_report_applies_partial_aggregation_and_group_limit_before_shuffles(
    spark, small_dir
):
    plan = get_query_plan(
        build_weekly_report(build_shifts(read_trips(spark, small_dir)))
    )
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    pre_shuffle_nodes = [
        nodes[i - 1] for i, node in enumerate(nodes) if node == "Exchange"
    ]
    assert pre_shuffle_nodes == ["HashAggregate", "HashAggregate", "WindowGroupLimit"]


def test_unused_columns_are_pruned(spark, small_dir):
    plan = get_query_plan(fleet.rest_between_shifts(spark, small_dir))
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    required_columns = [
        "taxi_id",
        "trip_start",
        "trip_end",
        "trip_seconds",
        "trip_miles",
        "trip_total",
    ]
    assert re.findall(r"[<,](\w+):", read_schema) == required_columns


@pytest.mark.parametrize(
    ("job", "sql"),
    [(deadhead, DEADHEAD), (company_history, COMPANY_HISTORY)],
    ids=["legs", "runs"],
)
def test_slicing_skewed_days_preserves_sequences(spark, awkward_dir, job, sql):
    assert_matches_sql(
        job(read_trips(spark, awkward_dir), max_rows=6), sql, awkward_dir
    )


def test_slicing_skewed_days_preserves_trip_numbers(spark, awkward_dir):
    trips = read_trips(spark, awkward_dir)
    assert collect_sorted_tuples(
        assign_trips_to_sessions(trips, max_rows=6)
    ) == collect_sorted_tuples(assign_trips_to_sessions(trips))


def test_commit_load_does_not_broadcast_trips_from_concurrent_loads(
    warehouse, tmp_path, monkeypatch
):
    staged = make_batch(1, make_trip("both"), make_trip("slow")) + make_batch(
        2, make_trip("both"), make_trip("fast")
    )
    stage_parquet(warehouse, write_dataset(tmp_path / "staged", "staged_trips", staged))
    slow_load = prepare_load(warehouse.snapshot(), only=col("batch_id") == 1)
    load_batches(warehouse, only=col("batch_id") == 2)
    concurrent_files = {*warehouse.read(TRIPS).inputFiles()}
    original_join = type(slow_load.batches).join
    plans = []

    def join_and_explain(left: DataFrame, right: DataFrame, *args) -> DataFrame:
        joined_df = original_join(left, right, *args)
        if concurrent_files.intersection(joined_df.inputFiles()):
            joined_df.collect()
            plans.append(get_query_plan(joined_df))
        return joined_df

    monkeypatch.setattr(type(slow_load.batches), "join", join_and_explain)
    commit_load(slow_load)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    stored_rows = collect_sorted_tuples(warehouse.read(TRIPS), "trip_id", "batch_id")
    assert stored_rows == [("both", 2), ("fast", 2), ("slow", 1)]
