"""Test partition pruning: incremental jobs must not read or rewrite unaffected weeks."""

from collections.abc import Callable

import pytest

from shiftline.functions.times import WEEK
from shiftline.plans.extents import compute_extents
from shiftline.plans.ingest.corrections import roll_back_load
from shiftline.plans.ingest.storage import import_trips
from shiftline.plans.shifts.additive import ADDITIVE_SHIFTS, update_additively
from shiftline.plans.shifts.incremental import read_shifts, update_shifts
from shiftline.plans.shifts.repair import backfill_week
from shiftline.plans.tables import SHIFTS, TRIPS
from shiftline.sources.warehouse import Warehouse, week_of
from tests.compare import collect_sorted_tuples
from tests.rows import MONDAY, at_hour, make_trip, create_trips_df

HOURS_PER_WEEK = 168

# Weeks 0 and 30 are isolated. One trip (a meter left running) spans weeks 10 to 13.
HISTORY = [
    make_trip("early"),
    make_trip("endless", 10 * HOURS_PER_WEEK, 13 * HOURS_PER_WEEK + 8),
    make_trip("after", 13 * HOURS_PER_WEEK + 8, 13 * HOURS_PER_WEEK + 9, load=1),
    make_trip("late", 30 * HOURS_PER_WEEK, 30 * HOURS_PER_WEEK + 1),
]


@pytest.fixture
def weeks_touched(spark, warehouse, monkeypatch) -> Callable[[Callable], set[int]]:
    """Load HISTORY and return a function that reports which weeks a job reads or rewrites."""
    import_trips(warehouse, create_trips_df(spark, *HISTORY))
    original_read_folders = Warehouse.read_folders
    tables = (TRIPS, SHIFTS, ADDITIVE_SHIFTS)

    def get_current_folders() -> set[str]:
        return {
            folder
            for table in tables
            for folder in warehouse.snapshot().folders_of(table)
        }

    def run_and_track_weeks(job: Callable) -> set[int]:
        warehouse.change(
            lambda changes: [compute_extents(changes, table) for table in tables]
        )
        initial_folders = get_current_folders()
        opened_folders = set()

        def read_folders_spy(self, table, names):
            opened_folders.update(
                names
                if table.week_column and get_current_folders() == initial_folders
                else ()
            )
            return original_read_folders(self, table, names)

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "read_folders", read_folders_spy)
            job()
        return {
            (week_of(name) - MONDAY.date()) // WEEK
            for name in opened_folders | (get_current_folders() ^ initial_folders)
        }

    return run_and_track_weeks


def test_additive_update_prunes_unaffected_weeks(spark, warehouse, weeks_touched):
    update_additively(warehouse)
    import_trips(
        warehouse,
        create_trips_df(
            spark,
            make_trip("new", 12 * HOURS_PER_WEEK, 12 * HOURS_PER_WEEK + 1, load=2),
        ),
    )
    results = []
    assert weeks_touched(lambda: results.append(update_additively(warehouse))) == {
        10,
        12,
    }
    assert collect_sorted_tuples(results[0], "action", "trip_count") == [
        ("kept", 1),
        ("kept", 1),
        ("updated", 4),
    ]
    assert (
        collect_sorted_tuples(update_additively(warehouse), "action") == [("kept",)] * 3
    )


def test_backfill_prunes_unaffected_weeks(warehouse, weeks_touched):
    assert weeks_touched(lambda: update_shifts(warehouse)) == {0, 10, 13, 30}
    assert weeks_touched(
        lambda: backfill_week(warehouse, MONDAY.date() + 12 * WEEK)
    ) == {10, 13}
    assert collect_sorted_tuples(read_shifts(warehouse), "trip_count") == [
        (1,),
        (1,),
        (2,),
    ]


def test_load_rollback_prunes_unaffected_weeks(warehouse, weeks_touched):
    update_shifts(warehouse)
    assert weeks_touched(
        lambda: roll_back_load(warehouse, HISTORY[2]["created_at"])
    ) == {10, 13}
    assert collect_sorted_tuples(read_shifts(warehouse), "hi", "trip_count")[1] == (
        at_hour(13 * HOURS_PER_WEEK + 9),
        1,
    )
