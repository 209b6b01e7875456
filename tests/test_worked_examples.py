"""Test report and audit queries against hand-calculated results for edge cases."""

import math
from datetime import date, datetime

import pytest

from shiftline.plans.fleet import queries as fleet
from shiftline.plans.quality import queries as quality
from shiftline.plans.reports import queries as reports
from shiftline.plans.shifts import queries as shifts
from tests.compare import collect_sorted_tuples
from tests.rows import HEADER, at_hour, make_batch, csv_line, make_trip, write_datasets

# Late-arriving data: a load from 2025 onward, after the run the queries use as their baseline.
LATE = {"load": 300}
UNMETERED = {"trip_seconds": 0, "trip_miles": 0.0}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given datasets, optionally selecting columns."""
    return lambda query, *columns, **datasets: collect_sorted_tuples(
        query(spark, write_datasets(tmp_path, **datasets)), *columns
    )


def test_reconciles_revenue_across_week_boundary(run):
    trips = [
        make_trip("sunday", 167, 167.5, trip_total=1),
        make_trip("monday", 168, 169, trip_total=2),
        make_trip("unmetered", 170, 171, trip_total=4, **UNMETERED),
        make_trip("linked by it", 172, 173, trip_total=8),
        make_trip("own shift", 180, 181, trip_total=16),
        make_trip("unpaid", 190, 191, trip_total=None),
    ]
    assert run(fleet.weekly_revenue_reconciliation, trips=trips) == [
        (at_hour(0), 1, 0, 1, 0, 0, 10, 11),
        (at_hour(168), 5, 2, 30, 4, 10, 0, 16),
    ]


def test_rest_threshold_is_eight_hours_and_ignores_unpaid_trips(run):
    trips = [make_trip(str(start), start, start + 1) for start in (0, 3, 11.75, 20.75)]
    trips.append(make_trip("unpaid", 16, 17, trip_total=None))
    assert run(
        fleet.rest_between_shifts, "work_end", "rest_hours", "run_length", trips=trips
    ) == [
        (at_hour(1), None, 1),
        (at_hour(4), 2, 2),
        (at_hour(12.75), 7.75, 3),
        (at_hour(21.75), 8, 1),
    ]


def test_duty_hours_split_at_midnight_and_sum_over_seven_day_window(run):
    trips = [
        make_trip("night", 22, 27),
        make_trip("no time", 80, 80),
        make_trip("till midnight", 167, 168),
    ]
    trips.append(make_trip("eighth day", 180, 184))
    assert run(fleet.rolling_duty_hours, trips=trips) == [
        ("cab", date(2024, 12, 2), 2, 2, 1),
        ("cab", date(2024, 12, 3), 3, 5, 2),
        ("cab", date(2024, 12, 8), 1, 6, 3),
        ("cab", date(2024, 12, 9), 4, 8, 3),
    ]


def test_taxi_counts_as_on_shift_in_hour_of_last_trip_end(run):
    trips = [
        make_trip("a", 8.5, 10),
        make_trip("b", 9, 9.25, taxi_id="other", **UNMETERED),
    ]
    trips.append(make_trip("c", 9.5, 9.75, taxi_id="other"))
    assert run(fleet.taxis_on_shift_by_hour, trips=trips) == [
        (at_hour(8), 1, 1, 1, 1.0),
        (at_hour(9), 2, 1, 1, 0.5),
        (at_hour(10), 1, 0, 0, 0.0),
    ]


def test_attributes_shift_to_most_frequent_company_of_qualifying_trips(run):
    companies_by_taxi = {
        "tie": ["b", "B", None, None],
        "blank": ["", "", "B"],
        "none": [None],
        "low": ["B"],
    }
    trips = [
        make_trip(f"{taxi_id} {index}", taxi_id=taxi_id, company=company)
        for taxi_id, companies in companies_by_taxi.items()
        for index, company in enumerate(companies)
    ]
    trips.append(make_trip("no vote", taxi_id="tie", company="b", **UNMETERED))
    columns = ("company", "row_num", "taxi_id", "shift_total")
    assert run(reports.company_top_shifts, *columns, trips=trips) == [
        ("", 1, "blank", 30),
        ("B", 1, "tie", 40),
        ("B", 2, "low", 10),
    ]


def test_revisions_exclude_unpublished_weeks_and_sub_cent_changes(run):
    trips = [
        make_trip("a", taxi_id="first", trip_total=50),
        make_trip("b", taxi_id="second"),
        make_trip("under a cent", taxi_id="first", trip_total=0.004, **LATE),
        make_trip("overtakes", taxi_id="third", trip_total=20, **LATE),
        make_trip("unpublished week", 170, 171, **LATE),
    ]
    assert run(reports.report_revisions, trips=trips) == [
        (at_hour(0), 2, "second", at_hour(8), 10, "third", at_hour(8), 20),
        (at_hour(0), 3, None, None, None, "second", at_hour(8), 10),
    ]


def test_change_feed_classifies_inserted_updated_and_merged_shifts(run):
    trips = [make_trip(str(start), start, start + 1) for start in (0, 4, 20, 40)]
    late_trip_specs = [
        ("link", 2, 3, 5),
        ("longer", 21, 22, None),
        ("in", 40, 41, None),
        ("new", 60, 61, 7),
    ]
    trips += [
        make_trip(*trip_args, trip_total=total, **LATE)
        for *trip_args, total in late_trip_specs
    ]
    assert run(shifts.shift_change_feed, trips=trips) == [
        ("cab", at_hour(0), at_hour(6), "fused", 2, 3, 1, 25, 5),
        ("cab", at_hour(20), at_hour(23), "updated", 1, 1, 0, 10, 0),
        ("cab", at_hour(60), at_hour(62), "inserted", 0, 1, 1, 7, 7),
    ]


def test_flags_inconsistent_trips_only_when_tolerances_are_exceeded(run):
    cases = {
        "at all limits": {
            "trip_seconds": 2700,
            "trip_miles": 75.0,
            "trip_total": 10.004,
        },
        "unknown": {"trip_seconds": None, "fare": None},
        "a cent off": {"tips": 0.01},
        "a second off": {"trip_seconds": 4501},
        "too fast": {"trip_miles": 100.5},
        "not a number": {"trip_total": math.nan, "trip_miles": math.nan},
    }
    trips = [
        make_trip(trip_id, **{"trip_seconds": 3600} | overrides)
        for trip_id, overrides in cases.items()
    ]
    columns = ("trip_id", "bad_total", "bad_seconds", "bad_speed")
    assert run(quality.inconsistent_trips, *columns, trips=trips) == [
        ("a cent off", True, False, False),
        ("a second off", False, True, False),
        ("not a number", True, False, True),
        ("too fast", False, False, True),
    ]


def test_suspect_trips_are_excluded_from_vetted_totals_without_splitting_shift(run):
    trip_specs = [
        ("a", 0, 1, 10),
        ("copy of a", 0, 1, 10),
        ("inflated", 2, 3, 900),
        ("b", 4, 5, 10),
    ]
    trips = [
        make_trip(*trip_args, trip_seconds=3600, trip_total=total)
        for *trip_args, total in trip_specs
    ]
    columns = ("lo", "shift_total", "trip_count")
    assert run(quality.weekly_top_vetted_shifts, *columns, trips=trips) == [
        (at_hour(0), 20, 2)
    ]


def test_taxi_id_correction_splits_old_shift_and_moves_trip_to_another(run):
    trips = [make_trip("a", 0, 1), make_trip("b", 2, 3), make_trip("c", 4, 5)]
    staged_trips = make_batch(
        1,
        trips[0],
        make_trip("b", 2, 3, taxi_id="other"),
        make_trip("d", 3, 4, taxi_id="other"),
    )
    columns = ("taxi_id", "lo", "trip_count", "n_updated", "n_inserted")
    assert run(
        shifts.corrections_to_shifts, *columns, trips=trips, staged_trips=staged_trips
    ) == [
        ("cab", at_hour(0), 1, 0, 0),
        ("cab", at_hour(4), 1, 0, 0),
        ("other", at_hour(2), 2, 1, 1),
    ]


def test_expects_weekly_file_from_each_sender_since_its_first_week(run):
    trip_by_path = {
        "a/trips-2024-week-51.csv": make_trip("fine"),
        "a/trips-2024-week-52.csv": make_trip("unreadable", fare="free"),
        "a/trips-2024-week-53.csv": make_trip("no such week"),
        "a/trips-2025-week-01.csv": make_trip("padded"),
        "trips-2025-week-1.staged.csv": make_trip("marked"),
    }
    files = [
        {"file_id": file_id, "path": path, "arrived_at": at_hour(file_id)}
        for file_id, path in enumerate(trip_by_path)
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, trip in enumerate(trip_by_path.values())
        for line_no, line in enumerate([HEADER, csv_line(trip)], 1)
    ]
    assert run(
        quality.missing_weekly_files, intake_files=files * 2, intake_lines=lines
    ) == [
        ("", datetime(2024, 12, 30), 1, at_hour(4), "marked"),
        ("a/", datetime(2024, 12, 16), 1, at_hour(0), "loaded"),
        ("a/", datetime(2024, 12, 23), 1, at_hour(1), "failed"),
        ("a/", datetime(2024, 12, 30), 0, None, "missing"),
    ]
