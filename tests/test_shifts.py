"""Tests for shift sessionization, incremental updates, repairs and reporting."""

import math
from datetime import date, datetime

import pytest

from shiftline.functions.times import TICK
from shiftline.plans.ingest.corrections import roll_back_load
from shiftline.plans.ingest.storage import compact, import_trips
from shiftline.plans.reports.display import format_for_display, render_weekly_tables
from shiftline.plans.reports.flows import refresh_report
from shiftline.plans.reports.weekly import build_weekly_report
from shiftline.plans.shifts.additive import update_additively
from shiftline.plans.shifts.incremental import (
    read_shifts,
    refresh_shifts,
    merge_new_loads,
    update_shifts,
)
from shiftline.plans.shifts.model import build_shifts
from shiftline.plans.shifts.repair import backfill_week
from shiftline.plans.shifts.versions import read_version, write_monthly_versions
from shiftline.sources.datasets import read_trips
from shiftline.sources.warehouse import CommitConflict, Warehouse
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.rows import MONDAY, at_hour, make_trip, create_trips_df

UNPAID = {"trip_total": None}

# Each case holds the input trips and the expected (lo, hi, trip_count) per shift, with bounds in hours.
CASES = {
    "a break of exactly an hour fuses": (
        [make_trip("a", 0, 1), make_trip("b", 2, 3)],
        [(0, 4, 2)],
    ),
    "a long trip holds the shift open": (
        [make_trip("a", 0, 10), make_trip("b", 1, 2), make_trip("c", 10.5, 11)],
        [(0, 12, 3)],
    ),
    "a trip of no length counts": ([make_trip("a", 5, 5)], [(5, 6, 1)]),
    "an unpaid trip links and stretches": (
        [
            make_trip("a", 0, 1),
            make_trip("b", 2, 3, **UNPAID),
            make_trip("c", 4, 5),
            make_trip("d", 6, 7, **UNPAID),
        ],
        [(0, 8, 2)],
    ),
    "unpaid and unmetered trips are no shift": (
        [make_trip("a", **UNPAID), make_trip("b", trip_seconds=0, trip_miles=None)],
        [],
    ),
    "ids differ by case": (
        [make_trip("a"), make_trip("b", taxi_id="CAB")],
        [(8, 10, 1), (8, 10, 1)],
    ),
}


def summarize_shifts(shifts) -> list[tuple]:
    """Return (lo, hi, trip_count) for each shift, with bounds in hours since MONDAY."""
    return [
        (*((bound - MONDAY).total_seconds() / 3600 for bound in bounds), trip_count)
        for *bounds, trip_count in collect_sorted_tuples(
            shifts, "lo", "hi", "trip_count"
        )
    ]


def ids_in_time_order(warehouse) -> list[str]:
    return [
        shift_id
        for _, shift_id in collect_sorted_tuples(
            read_shifts(warehouse), "lo", "shift_id"
        )
    ]


def load(warehouse, *trips: dict) -> None:
    import_trips(warehouse, create_trips_df(warehouse.spark, *trips))
    update_shifts(warehouse)


@pytest.mark.parametrize(("trips", "wanted"), CASES.values(), ids=CASES)
def test_build_shifts_sessionizes_trips(spark, trips, wanted):
    assert summarize_shifts(build_shifts(create_trips_df(spark, *trips))) == wanted


def test_gap_just_over_one_hour_starts_new_shift(spark):
    trips = create_trips_df(
        spark, make_trip("a", 0, 1), make_trip("b", 2, 3, trip_start=at_hour(2) + TICK)
    )
    assert build_shifts(trips).count() == 2


def test_shift_id_is_stable_when_extended_across_weeks_and_merged(warehouse):
    load(
        warehouse,
        make_trip("a", 0, 1),
        make_trip("b", 4, 5),
        make_trip("c", -3, -2, **UNPAID),
    )
    first_id, _ = ids_in_time_order(warehouse)
    load(
        warehouse,
        make_trip("d", -1, -1, load=1),
        make_trip("e", 2, 3, load=1, **UNPAID),
    )
    assert summarize_shifts(read_shifts(warehouse)) == [(-3, 6, 3)]
    assert ids_in_time_order(warehouse) == [first_id]


def test_update_rewrites_only_affected_week_partitions(warehouse):
    load(warehouse, make_trip("old", -500, -499), make_trip("for weeks", -200, 100))
    old_week = [at_hour(-504).date()]
    files_before = read_shifts(warehouse, old_week).inputFiles()
    load(warehouse, make_trip("new", 101, 102, load=1))
    assert summarize_shifts(read_shifts(warehouse)) == [(-500, -498, 1), (-200, 103, 2)]
    assert read_shifts(warehouse, old_week).inputFiles() == files_before != []


def test_update_is_idempotent_after_compaction(warehouse):
    load(warehouse, make_trip("a"))
    load(warehouse, make_trip("b", load=1))
    compact(warehouse)
    version = warehouse.latest_version()
    update_shifts(warehouse)
    assert warehouse.latest_version() == version
    assert summarize_shifts(read_shifts(warehouse)) == [(8, 10, 2)]


def test_out_of_order_incremental_imports_match_full_build(
    spark, warehouse, awkward_dir
):
    trips = read_trips(spark, awkward_dir)
    for batch_df in trips.randomSplit([1.0, 1.0, 1.0], seed=1):
        import_trips(warehouse, batch_df)
        update_shifts(warehouse)
    actual_df = read_shifts(warehouse)
    expected_df = build_shifts(trips)
    assert_rows_equal(
        collect_sorted_tuples(actual_df.drop("shift_id")),
        collect_sorted_tuples(expected_df.drop("shift_id")),
    )


def test_update_does_not_skip_concurrently_imported_trips(spark, warehouse):
    import_trips(warehouse, create_trips_df(spark, make_trip("a", load=5)))
    with pytest.raises(CommitConflict), warehouse.transaction() as txn:
        merge_new_loads(txn)
        import_trips(warehouse, create_trips_df(spark, make_trip("older")))
    update_shifts(warehouse)
    assert summarize_shifts(read_shifts(warehouse)) == [(8, 10, 2)]


def test_failed_update_aborts_report_and_can_be_retried(spark, warehouse, monkeypatch):
    def fail_publish(*_):
        raise OSError("storage lost")

    load(warehouse, make_trip("a"))
    import_trips(warehouse, create_trips_df(spark, make_trip("b", load=1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="storage lost"):
        patch.setattr(Warehouse, "publish", fail_publish)
        refresh_report(warehouse)
    assert summarize_shifts(read_shifts(warehouse)) == [(8, 10, 1)]
    assert collect_sorted_tuples(refresh_report(warehouse), "trip_count") == [(2,)]


def test_full_refresh_overwrites_table(spark, warehouse):
    refresh_shifts(
        warehouse, create_trips_df(spark, make_trip("gone", 200, 201, load=5))
    )
    refresh_shifts(warehouse, create_trips_df(spark, make_trip("a")))
    assert summarize_shifts(read_shifts(warehouse)) == [(8, 10, 1)]


def test_load_rollback_splits_and_removes_shifts(warehouse):
    load(
        warehouse,
        make_trip("a", 0, 1),
        make_trip("b", 4, 5),
        make_trip("apart", 30, 31),
    )
    ids_before = ids_in_time_order(warehouse)
    load(
        warehouse,
        make_trip("c", 2, 3, load=1),
        make_trip("d", -1, 0, load=1),
        make_trip("e", 20, 21, load=1),
    )
    roll_back_load(warehouse, make_trip("c", load=1)["created_at"])
    assert summarize_shifts(read_shifts(warehouse)) == [
        (0, 2, 1),
        (4, 6, 1),
        (30, 32, 1),
    ]
    assert ids_in_time_order(warehouse) == ids_before


def test_backfill_replaces_only_shifts_in_target_week(spark, warehouse):
    load(
        warehouse,
        make_trip("elsewhere", 200, 201),
        make_trip("stale", 50, 51),
        make_trip("edge", 0, 1),
    )
    load(warehouse, make_trip("week before", -2, -1, load=1))
    boundary_shift_id, _, _ = ids_in_time_order(warehouse)
    source_trips = [
        make_trip("week before", -2, -1),
        make_trip("edge", 0, 1),
        make_trip("missed", -4, -3),
    ]
    backfill_week(
        warehouse,
        MONDAY.date(),
        create_trips_df(spark, *source_trips, make_trip("pending", load=2)),
    )
    assert summarize_shifts(read_shifts(warehouse)) == [(-4, 2, 3), (200, 202, 1)]
    assert ids_in_time_order(warehouse)[0] == boundary_shift_id


def test_monthly_versions_are_point_in_time_snapshots(spark, warehouse):
    trips = create_trips_df(
        spark, make_trip("a"), make_trip("late", created_at=datetime(2025, 2, 1))
    )
    write_monthly_versions(warehouse, trips)
    assert summarize_shifts(read_version(warehouse, date(2024, 12, 1))) == [(8, 10, 1)]
    assert summarize_shifts(read_version(warehouse, date(2025, 2, 1))) == [(8, 10, 2)]
    with pytest.raises(LookupError):
        read_version(warehouse, date(2025, 1, 1))


def test_additive_update_recomputes_counts_and_reports_conflicts(
    spark, warehouse, caplog
):
    old_trips = [
        make_trip("recounted", 0, 1),
        make_trip("contested", 10, 20),
        make_trip("touched", 30, 31),
    ]
    new_trips = [
        make_trip(f"new {start}", start, start + 1, load=1) for start in (1, 11, 16, 32)
    ]
    update_additively(warehouse, create_trips_df(spark, *old_trips))
    shifts = update_additively(
        warehouse, create_trips_df(spark, *old_trips, *new_trips)
    )
    assert summarize_shifts(shifts) == [
        (0, 3, 3),
        (10, 21, 1),
        (30, 32, 1),
        (32, 34, 1),
    ]
    actions = [action for _, action in collect_sorted_tuples(shifts, "lo", "action")]
    assert actions == ["updated", "conflict", "kept", "inserted"]
    assert "1 shifts overlap several new ranges" in caplog.text


def test_report_ranks_by_cents_and_breaks_ties_by_taxi_id(spark):
    totals = {"nan": math.nan, "b": 5.001, "a": 5.0, "c": 5.0, "low": 1.0}
    trips = [
        make_trip(taxi_id, taxi_id=taxi_id, trip_total=total)
        for taxi_id, total in totals.items()
    ]
    report = build_weekly_report(build_shifts(create_trips_df(spark, *trips)), places=3)
    assert collect_sorted_tuples(report, "row_num", "taxi_id") == [
        (1, "nan"),
        (2, "a"),
        (3, "b"),
    ]


def test_report_renders_one_table_per_week(spark):
    trips = create_trips_df(
        spark, make_trip("a", 170, 171), make_trip("b", taxi_id="0123456789abcdef")
    )
    first_table, second_table = render_weekly_tables(
        format_for_display(build_weekly_report(build_shifts(trips)))
    )
    title, header, _, data_row = first_table.splitlines()
    assert (title, second_table.splitlines()[0]) == (
        "Week of 2024-12-02",
        "Week of 2024-12-09",
    )
    assert header.strip() == (
        "Taxi ID  Trip count  Fares  Tips  Tolls  Extras  Total  Total miles  Total seconds"
    )
    assert data_row.split() == [
        "012345...abcdef",
        "1",
        "10.00",
        "-",
        "-",
        "-",
        "10.00",
        "2.00",
        "600",
    ]
