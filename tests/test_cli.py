"""End-to-end CLI tests, from input files to printed reports."""

import re
from pathlib import Path

import pytest

from shiftline.catalog import get_named_queries
from shiftline.cli import main
from shiftline.plans.shifts.incremental import read_shifts
from shiftline.plans.tables import REJECTS
from shiftline.streaming.status import TAXI_STATUS
from tests.compare import collect_sorted_tuples
from tests.rows import make_batch, make_trip, write_csv, write_dataset


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_command(*arguments: object) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_cold_start_prints_same_report_on_rerun(run, warehouse, tmp_path):
    rides = [
        make_trip(trip_id, trip_start="12/2/2024 8:00:00 AM")
        for trip_id in ("a", "a", "b", None)
    ]
    export = write_csv(tmp_path / "export.csv", *rides)
    first, second = (
        run("cold-start", warehouse.root, export, tmp_path / "in") for _ in range(2)
    )
    assert first == second
    assert first.splitlines()[0] == "Week of 2024-12-02"
    assert first.splitlines()[3].split()[:3] == ["cab...cab", "2", "20.00"]
    assert not warehouse.read(REJECTS).isEmpty()


def test_daily_ingest_and_maintenance_workflow(run, warehouse, tmp_path):
    write_csv(tmp_path / "intake/a.csv", make_trip("a"), make_trip("b", fare="free"))
    run("ingest", warehouse.root, tmp_path / "intake")
    assert "fare is unreadable in row 3" in run("ledger", warehouse.root)
    run("salvage", warehouse.root)
    run("compact", warehouse.root)
    assert "cab...cab" in run("report", warehouse.root, "--places", 1)
    assert "/failed_batches/" in run("unused", warehouse.root)
    assert not Path(warehouse.root.removeprefix("file:"), "staging").exists()


def test_workers_ingest_files_and_missing_week_is_reported(run, warehouse, tmp_path):
    for week in ("2024-week-52", "2025-week-2"):
        write_csv(tmp_path / f"intake/trips-{week}.csv", make_trip(week))
    run("work", warehouse.root, tmp_path / "intake", "--workers", 2)
    output = run("missing", warehouse.root)
    assert re.findall(r"\|([\d-]+) 00:00:00.*\|(\w+)\|", output) == [
        ("2024-12-30", "missing")
    ]


def test_retractions_and_corrections_propagate_to_shifts(run, warehouse, tmp_path):
    history = [make_trip("a"), make_trip("faulty", 20, 21, load=1)]
    corrections = make_batch(1, make_trip("a", trip_total=12))
    run("import", warehouse.root, write_dataset(tmp_path / "history", "trips", history))
    run("refresh", warehouse.root)
    run("retract", warehouse.root, history[1]["created_at"])
    run(
        "correct",
        warehouse.root,
        write_dataset(tmp_path / "mended", "staged_trips", corrections),
    )
    run("update", warehouse.root, "--change-feed")
    run("backfill", warehouse.root, "2024-12-04")
    assert collect_sorted_tuples(read_shifts(warehouse), "shift_total") == [(12,)]


def test_stream_processes_available_data_and_stops(run, warehouse, tmp_path):
    write_dataset(
        tmp_path / "loads/first", "trips", [make_trip("a"), make_trip("b", 9, 10)]
    )
    run("stream", "taxi-status", warehouse.root, tmp_path / "loads")
    assert collect_sorted_tuples(
        warehouse.read(TAXI_STATUS), "last_trip_id", "current_trips"
    ) == [("b", 2)]


def test_trained_model_predicts_missing_total(run, spark, warehouse, tmp_path):
    history = [
        make_trip(str(n), trip_miles=n, trip_total=4.0 * n) for n in range(1, 20)
    ]
    new_trips_path = write_dataset(
        tmp_path / "later", "trips", [make_trip("new", trip_miles=8, trip_total=None)]
    )
    run("import", warehouse.root, write_dataset(tmp_path / "history", "trips", history))
    run("train", "total", warehouse.root, tmp_path / "model")
    run(
        "score",
        "total",
        tmp_path / "model",
        new_trips_path,
        "--output",
        tmp_path / "scores",
    )
    (scored,) = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert scored.predicted_total == pytest.approx(32, rel=0.1)


def test_queries_are_listed_and_run_by_name(run, spark, small_dir, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == [
        *get_named_queries()
    ]
    run("query", "staged_column_profile", small_dir, "--output", tmp_path / "profile")
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 23
    with pytest.raises(SystemExit):
        run("query", "no_such_query", small_dir)
