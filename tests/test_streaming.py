"""Tests for streaming jobs: crash recovery, restarts and long-running queries."""

import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from shiftline.plans.ingest import intake
from shiftline.plans.ingest.ledger import read_ledger
from shiftline.plans.ingest.loading import commit_load
from shiftline.plans.ingest.storage import compact
from shiftline.plans.tables import BATCH_LOG, MARKED_FILES, REJECTS, TRIPS
from shiftline.schemas import DATASETS
from shiftline.sources.datasets import stream_parquet
from shiftline.sources.folder import Folder
from shiftline.sources.warehouse import Warehouse
from shiftline.streaming import queries
from shiftline.streaming.closing import CLOSED_SHIFTS, LATE_TRIPS, emit_closed_shifts
from shiftline.streaming.demand import AREA_DEMAND, maintain_area_demand
from shiftline.streaming.intake import watch_intake
from shiftline.streaming.quality import (
    BATCH_METRICS,
    VALID_TRIPS,
    STREAM_REJECTS,
    deduplicate,
    monitor_rejects,
)
from shiftline.streaming.runner import commit_batches
from shiftline.streaming.shifts import LIVE_SHIFTS, maintain_shifts
from tests.compare import collect_sorted_tuples
from tests.rows import (
    HEADER,
    at_hour,
    make_batch,
    csv_line,
    make_trip,
    write_csv,
    write_dataset,
    write_datasets,
)

TWO_WEEKS_IN_HOURS = 14 * 24
A_MONTH_AGO = time.time() - 31 * 86400


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to the source folder and runs a job on all available input."""

    def write_and_run(job: Callable, rows: list[dict], dataset: str = "trips") -> None:
        if rows:
            write_dataset(tmp_path / "watched" / uuid4().hex, dataset, rows)
        stream = stream_parquet(spark, str(tmp_path / "watched"), DATASETS[dataset])
        job(stream, warehouse).awaitTermination()

    return write_and_run


@contextmanager
def crash(when: str, commit_no: int = 1) -> Iterator[None]:
    """Inject a failure 'before' or 'after' a commit and expect the stream to fail before checkpointing."""
    original_publish = Warehouse.publish
    commit_counter = count(1)

    def publish_or_fail(warehouse, snapshot) -> bool:
        if next(commit_counter) < commit_no:
            return original_publish(warehouse, snapshot)
        if when == "after":
            original_publish(warehouse, snapshot)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish", publish_or_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("when", ["before", "after"])
def test_replayed_batch_is_applied_to_shifts_exactly_once(warehouse, deliver, when):
    with crash(when):
        deliver(maintain_shifts, [make_trip("a")])
    deliver(maintain_shifts, [make_trip("b", load=1)])
    assert collect_sorted_tuples(warehouse.read(LIVE_SHIFTS), "trip_count") == [(2,)]


def test_window_state_survives_batch_replay(warehouse, deliver):
    with crash("after"):
        deliver(maintain_area_demand, [make_trip("a", pickup_community_area=1)])
    deliver(maintain_area_demand, [make_trip("b", 8.25, pickup_community_area=1)])
    windows = collect_sorted_tuples(
        warehouse.read(AREA_DEMAND), "window_start", "pickups"
    )
    assert windows == [
        (at_hour(7.25), 1),
        (at_hour(7.5), 2),
        (at_hour(7.75), 2),
        (at_hour(8), 2),
        (at_hour(8.25), 1),
    ]


def test_shift_closes_only_after_watermark_passes_its_end(warehouse, deliver):
    deliver(
        emit_closed_shifts,
        [make_trip("a", 0, 1), make_trip("ahead", 2 + TWO_WEEKS_IN_HOURS, 999)],
    )
    assert warehouse.read(CLOSED_SHIFTS).isEmpty()
    on_time_trip = make_trip("b", 2, 3, load=1)
    late_trip = make_trip("late", 1.75, 2, load=1)
    for column, data_type in DATASETS["trips"].items():
        late_trip[column] = late_trip[column] or (
            column if data_type == "string" else len(column)
        )
    deliver(
        emit_closed_shifts,
        [on_time_trip, late_trip, make_trip("c", 5 + TWO_WEEKS_IN_HOURS, 999, load=1)],
    )
    assert collect_sorted_tuples(
        warehouse.read(CLOSED_SHIFTS), "lo", "hi", "trip_count"
    ) == [(at_hour(0), at_hour(4), 2)]
    assert collect_sorted_tuples(warehouse.read(LATE_TRIPS)) == [
        tuple(late_trip.values())
    ]


def test_deduplication_state_survives_restart(warehouse, deliver):
    deliver(
        deduplicate,
        make_batch(1, make_trip("a"), make_trip("b", fare="free")),
        "staged_trips",
    )
    deliver(deduplicate, make_batch(2, make_trip("a"), make_trip("b")), "staged_trips")
    assert collect_sorted_tuples(
        warehouse.read(VALID_TRIPS), "trip_id", "batch_id"
    ) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(
        warehouse.read(STREAM_REJECTS), "fare", "bad_column"
    ) == [("free", "fare")]


def test_replayed_batch_does_not_duplicate_alerts(warehouse, deliver):
    with crash("after"):
        deliver(
            monitor_rejects,
            make_batch(1, make_trip("a")) + make_batch(2, *[make_trip(None)] * 3),
            "staged_trips",
        )
    deliver(monitor_rejects, [], "staged_trips")
    assert collect_sorted_tuples(
        warehouse.read(BATCH_METRICS), "batch_id", "alert"
    ) == [(1, False), (2, True)]


def test_old_parquet_files_are_not_skipped(warehouse, deliver, tmp_path):
    deliver(maintain_shifts, [make_trip("a")])
    old_path = write_dataset(tmp_path / "watched/old", "trips", [make_trip("b")])
    os.utime(old_path, (A_MONTH_AGO, A_MONTH_AGO))
    deliver(maintain_shifts, [])
    assert collect_sorted_tuples(warehouse.read(LIVE_SHIFTS), "trip_count") == [(2,)]


def test_stream_fails_after_checkpoint_reset(warehouse, deliver, tmp_path):
    deliver(maintain_shifts, [make_trip("a")])
    (tmp_path / "warehouse/_streams").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
        deliver(maintain_shifts, [make_trip("b")])


def test_micro_batch_is_retried_after_commit_conflict(warehouse, deliver):
    def append_with_conflict(txn, batch_df) -> None:
        txn.append(LATE_TRIPS, batch_df)
        if txn.version == 0:
            warehouse.change(
                lambda concurrent_txn: concurrent_txn.append(LATE_TRIPS, batch_df)
            )

    def start_job(stream, _warehouse):
        return commit_batches(stream, warehouse, "copy", append_with_conflict, None)

    deliver(start_job, [make_trip("a")])
    assert warehouse.read(LATE_TRIPS).count() == 2


def run_watcher_once(warehouse, folder: Path, **options) -> list[tuple]:
    """Run a new watcher for one scan and return the ledger as (file name, status, n_staged) rows."""
    watch_intake(
        warehouse, str(folder), None, timedelta(hours=1), **options
    ).awaitTermination()
    attempts = collect_sorted_tuples(
        read_ledger(warehouse.snapshot()), "source", "status", "n_staged"
    )
    return [(Path(source).name, *rest) for source, *rest in attempts]


@pytest.mark.parametrize("when", ["before", "after"])
def test_watcher_resumes_after_crash(warehouse, tmp_path, when):
    folder = tmp_path / "intake"
    write_csv(
        folder / "first.csv", make_trip("a"), make_trip(None), modified=A_MONTH_AGO
    )
    with crash(when, commit_no=2):
        run_watcher_once(warehouse, folder)
    write_csv(
        folder / "meanwhile.csv", make_trip("a"), make_trip("b"), modified=A_MONTH_AGO
    )
    write_csv(folder / ".unfinished.csv", make_trip("c"))
    run_watcher_once(warehouse, folder)
    assert collect_sorted_tuples(warehouse.read(TRIPS), "trip_id") == [("a",), ("b",)]
    assert warehouse.read(REJECTS).count() == 1


def test_watcher_ingests_old_corrected_growing_and_empty_files(
    warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / "intake"
    yesterday = time.time() - 86400
    write_csv(
        folder / "mended.csv", make_trip("mended", fare="free"), modified=yesterday
    )
    write_csv(folder / "growing.csv", make_trip("first"))
    assert run_watcher_once(warehouse, folder) == [("mended.csv", "load_failed", 1)]

    def commit_after_compaction(load) -> None:
        compact(warehouse, BATCH_LOG)
        commit_load(load)

    monkeypatch.setattr(intake, "commit_load", commit_after_compaction)
    write_csv(folder / "mended.csv", make_trip("mended"), modified=yesterday + 1)
    write_csv(
        folder / "growing.csv",
        make_trip("first"),
        make_trip("second"),
        modified=yesterday,
    )
    write_csv(folder / "old.csv", make_trip("old"), modified=A_MONTH_AGO)
    (folder / "empty.csv").touch()
    os.utime(folder / "empty.csv", (yesterday, yesterday))
    assert run_watcher_once(warehouse, folder) == [
        ("empty.csv", "loaded", 0),
        ("growing.csv", "loaded", 2),
        ("mended.csv", "load_failed", 1),
        ("mended.csv", "loaded", 1),
        ("old.csv", "loaded", 1),
    ]
    assert warehouse.read(TRIPS).count() == 4


def test_running_watcher_marks_files_and_restages_file_renamed_back(
    warehouse, tmp_path
):
    folder = write_csv(tmp_path / "intake/a.csv", make_trip("a")).parent
    write_csv(folder / "a.staged.csv", make_trip("earlier"), make_trip("version"))
    write_csv(folder / "b.csv", "too,short")
    write_csv(folder / "c.txt")
    watcher = watch_intake(
        warehouse, str(folder), "1 second", timedelta(0), mark=True, load=False
    )
    try:
        wait_until(lambda: warehouse.read(MARKED_FILES).count() == 2)
        (folder / "a.staged.csv").rename(folder / "a.csv")
        wait_until(lambda: warehouse.read(MARKED_FILES).count() == 3)
    finally:
        watcher.stop()
    expected = [("a.csv", "staged", 1)] * 2 + [
        ("b.csv", "stage_failed", 0),
        ("c.txt", "loaded", 0),
    ]
    ledger = run_watcher_once(warehouse, folder, mark=True, load=False)
    assert [attempt for attempt in ledger if attempt[1] != "ignored"] == expected
    assert "b.failed.csv" not in [name for name, _, _ in ledger]
    suffixes = sorted("".join(path.suffixes[-2:]) for path in folder.iterdir())
    assert suffixes == [".failed.csv", ".staged.csv", ".staged.csv", ".txt"]


@pytest.fixture
def resent_dir(tmp_path) -> str:
    """Write intake data with back-to-back redeliveries of a path; each file shares a trip with the next."""
    files, lines = [], []
    for i, name in enumerate("aabbbccddeeb"):
        file_id = 100 - i
        files.append(
            {"file_id": file_id, "path": f"/in/{name}.csv", "arrived_at": at_hour(i)}
        )
        file_lines = [
            HEADER,
            *(csv_line(make_trip(f"t{trip_no}", fare=i)) for trip_no in (i, i + 1)),
        ]
        for line_no, line in enumerate(file_lines, 1):
            lines.append({"file_id": file_id, "line_no": line_no, "line": line})
    return write_datasets(tmp_path / "resent", intake_files=files, intake_lines=lines)


@pytest.fixture
def watcher_starts(monkeypatch) -> list[Warehouse]:
    """Record the warehouse passed to each watch_intake call made by a query."""
    warehouses = []

    def record_and_start(warehouse, folder, **options):
        warehouses.append(warehouse)
        return watch_intake(warehouse, folder, **options)

    monkeypatch.setattr(queries, "watch_intake", record_and_start)
    return warehouses


def test_set_modified_and_move_bypass_jvm_for_mounted_files(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(write_csv(tmp_path / "a.csv").parent))
    write_csv(tmp_path / "b.csv", modified=7)
    monkeypatch.setattr(folder, "_fs", None)
    folder.set_modified("a.csv", 1000.001)
    folder.move("a.csv", "new/a.csv")
    with pytest.raises(FileExistsError):
        folder.move("b.csv", "new/a.csv")
    actual = [
        (file.path.removeprefix(folder.uri), file.modified_micros)
        for file in folder.files()
    ]
    assert actual == [("/b.csv", 7_000_000), ("/new/a.csv", 1_000_001_000)]


def test_move_leaves_no_orphaned_checksum_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_bytes("a.csv", HEADER.encode())
    folder.move("a.csv", "a.staged.csv")
    assert [file.path for file in folder.files()] == [f"{folder.uri}/a.staged.csv"]
