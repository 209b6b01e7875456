"""Ingestion tests, from files and batches to the trips table: failures, reruns and concurrency."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftline.plans.ingest import intake, loading, queries
from shiftline.plans.ingest.cleaning import clean_batches
from shiftline.plans.ingest.corrections import apply_corrections
from shiftline.plans.ingest.intake import (
    ingest_folder,
    reingest_file,
    stage_folder,
    stage_parquet,
)
from shiftline.plans.ingest.ledger import (
    read_ledger,
    read_remaining_staged_rows,
    scan_staging_storage,
)
from shiftline.plans.ingest.lenient import salvage_failed
from shiftline.plans.ingest.loading import commit_load, load_batches, prepare_load
from shiftline.plans.ingest.sql import FILE_LEDGER, INSERT_CANDIDATES, FILE_STEP_LOG
from shiftline.plans.shifts.incremental import read_shifts, update_shifts
from shiftline.plans.tables import QUARANTINE, REJECTS, STAGING, TRIPS
from shiftline.session import run_concurrently
from shiftline.sources.text_files import read_files
from shiftline.sources.warehouse import CommitConflict, Warehouse
from tests.compare import assert_matches_sql, run_sql, collect_sorted_tuples
from tests.rows import (
    HEADER,
    at_hour,
    make_batch,
    csv_line,
    make_trip,
    write_csv,
    write_dataset,
)

INVERTED = make_trip("inverted", start=9, end=8)
BAD_TIME = make_trip("bad time", trip_end="n/a")
BAD_NUMBER = make_trip("bad number", trip_seconds="12.5")


@pytest.fixture
def stage(warehouse, tmp_path):
    """Return a function that stages rows in the warehouse."""

    def stage_rows(*rows: dict) -> None:
        stage_parquet(
            warehouse, write_dataset(tmp_path / uuid4().hex, "staged_trips", rows)
        )

    return stage_rows


def collect_batch_log(warehouse) -> list[tuple]:
    """Return (file name, status, staged, rejected, inserted, duplicate) for each attempt."""
    count_columns = ("n_staged", "n_rejected", "n_inserted", "n_duplicate")
    entries = collect_sorted_tuples(
        read_ledger(warehouse.snapshot()), "source", "status", *count_columns
    )
    return [(Path(source).name, *rest) for source, *rest in entries]


def ids(df) -> list[str]:
    return [trip_id for (trip_id,) in collect_sorted_tuples(df, "trip_id")]


def test_ingest_folder_records_each_file_status_and_is_idempotent(warehouse, tmp_path):
    folder = tmp_path / "intake"
    write_csv(
        folder / "b.txt",
        make_trip("one"),
        make_trip("one", fare=2),
        make_trip(""),
        INVERTED,
        modified=1000,
    )
    write_csv(
        folder / "a.csv",
        make_trip("one", fare=3),
        make_trip("one", 170, 171),
        modified=2000,
    )
    write_csv(folder / "c.csv", make_trip("c"), "too,short")
    write_csv(folder / "d.csv", make_trip("d"), INVERTED, BAD_TIME)
    write_csv(folder / "e.csv", make_trip("e"), INVERTED, BAD_NUMBER)
    write_csv(folder / "f.staged.csv", make_trip("f"))
    write_csv(folder / "g.csv")
    ingest_folder(warehouse, str(folder))

    assert collect_batch_log(warehouse) == [
        ("a.csv", "loaded", 2, 0, 1, 1),
        ("b.txt", "loaded", 4, 1, 2, 1),
        ("c.csv", "stage_failed", 0, 0, 0, 0),
        ("d.csv", "clean_failed", 3, 0, 0, 0),
        ("e.csv", "load_failed", 3, 1, 0, 0),
        ("f.staged.csv", "ignored", 0, 0, 0, 0),
        ("g.csv", "loaded", 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        read_ledger(warehouse.snapshot()).dropna(subset="error"), "error"
    ) == [
        ("line 3 has an unclosed quote or does not have 23 fields",),
        ("trip_end is unreadable in row 4",),
        ("trip_seconds is unreadable in row 4",),
    ]
    stored_trips = collect_sorted_tuples(
        warehouse.read(TRIPS), "trip_id", "hi", "fare", "created_at"
    )
    first_versions = [
        ("", at_hour(10), 10),
        ("one", at_hour(10), 10),
        ("one", at_hour(172), 10),
    ]
    assert [row[:3] for row in stored_trips] == first_versions
    assert stored_trips[0][3] == stored_trips[1][3] < stored_trips[2][3]
    reject_sources = [
        Path(source).name
        for (source,) in collect_sorted_tuples(warehouse.read(REJECTS), "source")
    ]
    assert reject_sources == ["b.txt", "e.csv"]
    remaining_ids = ids(read_remaining_staged_rows(warehouse.snapshot()))
    assert remaining_ids == ["bad number", "bad time", "d", "e", "inverted"]

    version = warehouse.latest_version()
    ingest_folder(warehouse, str(folder))
    assert warehouse.latest_version() == version


def test_file_is_reingested_when_fixed_or_on_request(warehouse, tmp_path):
    path = tmp_path / "intake/a.csv"
    for last_line in (BAD_NUMBER, make_trip("mended")):
        write_csv(path, make_trip("one"), INVERTED, last_line)
        ingest_folder(warehouse, str(path.parent))
    reingest_file(warehouse, str(path))
    assert collect_batch_log(warehouse) == [
        ("a.csv", "load_failed", 3, 1, 0, 0),
        ("a.csv", "loaded", 3, 1, 0, 2),
        ("a.csv", "loaded", 3, 1, 2, 0),
    ]
    assert ids(warehouse.read(REJECTS)) == ["inverted"] * 3


def test_staging_defers_files_modified_within_quiet_period(warehouse, tmp_path):
    write_csv(tmp_path / "intake/done.csv", make_trip("done"), modified=1000)
    write_csv(tmp_path / "intake/growing.csv", make_trip("first"), "half,a,li")
    stage_folder(warehouse, str(tmp_path / "intake"), quiet_period=timedelta(hours=1))
    assert collect_batch_log(warehouse) == [("done.csv", "staged", 1, 0, 0, 0)]


def test_ingest_handles_special_file_names_and_empty_files(warehouse, tmp_path):
    for name in ("_depot.csv", ".depot.csv", "_late/10:30.csv"):
        write_csv(tmp_path / "intake" / name, make_trip(name))
    (tmp_path / "intake/empty.csv").touch()
    ingest_folder(warehouse, str(tmp_path / "intake"))
    assert sorted(collect_batch_log(warehouse)) == [
        *(
            (name, "loaded", 1, 0, 1, 0)
            for name in (".depot.csv", "10:30.csv", "_depot.csv")
        ),
        ("empty.csv", "loaded", 0, 0, 0, 0),
    ]


def test_staging_reads_only_new_files_and_defers_those_modified_during_read(
    warehouse, tmp_path, monkeypatch
):
    folder, opened_files = tmp_path / "intake", []

    def read_with_concurrent_write(spark, files):
        opened_files.append([Path(file.state.path).name for file in files])
        result = read_files(spark, files)
        write_csv(folder / "growing.csv", make_trip("first"), make_trip("second"))
        return result

    write_csv(folder / "known.csv", make_trip("known"))
    stage_folder(warehouse, str(folder))
    write_csv(folder / "backdated.csv", make_trip("backdated"), modified=1000)
    write_csv(folder / "growing.csv", make_trip("first"))
    monkeypatch.setattr(intake, "read_files", read_with_concurrent_write)
    stage_folder(warehouse, str(folder))
    assert opened_files == [["backdated.csv", "growing.csv"], ["backdated.csv"]]
    assert ids(warehouse.read(STAGING)) == ["backdated", "known"]


def test_concurrent_staging_jobs_commit_without_duplicating_files(
    spark, warehouse, tmp_path
):
    folders = [
        str(write_csv(tmp_path / name / "a.csv", make_trip(name)).parent)
        for name in "xyy"
    ]
    run_concurrently(
        spark, [partial(stage_folder, warehouse, folder) for folder in folders]
    )
    assert ids(warehouse.read(STAGING)) == ["x", "y"]


def test_duplicate_batch_id_is_rejected(warehouse, stage):
    stage(*make_batch(1, make_trip("one")))
    for _ in ("while it waits", "after its load"):
        with pytest.raises(ValueError, match="batch_id 1 is taken"):
            stage(*make_batch(1, make_trip("other")))
        load_batches(warehouse)
    assert ids(warehouse.read(TRIPS)) == ["one"]


def test_load_deletes_only_staging_files_written_by_its_own_run(
    spark, warehouse, tmp_path
):
    batches = {name: make_batch(int(name), make_trip(name)) for name in "012"}
    source_paths = [
        write_dataset(tmp_path / name, "staged_trips", batches[name])
        for name in batches
    ]
    stage_parquet(Warehouse(spark, warehouse.root), source_paths[0], copy=True)
    stage_parquet(warehouse, source_paths[1], copy=True)
    stage_parquet(warehouse, source_paths[2])
    load_batches(warehouse)
    assert ids(warehouse.read(TRIPS)) == ["0", "1", "2"]
    assert ids(scan_staging_storage(warehouse)) == ["0"] and all(
        Path(path).exists() for path in source_paths
    )


def test_staging_by_header_handles_reordered_missing_and_repeated_headers(
    warehouse, tmp_path
):
    header = HEADER.split(",")
    fields = csv_line(make_trip("reversed", company="")).split(",")
    files = {
        "reversed.csv": [
            ",".join(reversed(header)).upper(),
            ",".join(reversed(fields)),
        ],
        "headless.csv": [csv_line(make_trip("headless", company=""))],
        "joined.csv": [HEADER, HEADER, csv_line(make_trip("joined", company=""))],
    }
    (tmp_path / "intake").mkdir()
    for name, lines in files.items():
        (tmp_path / "intake" / name).write_text("\n".join(lines))
    stage_folder(warehouse, str(tmp_path / "intake"), by_header=True)
    staged = collect_sorted_tuples(
        warehouse.read(STAGING), "trip_id", "fare", "company"
    )
    assert staged == [
        (trip_id, "10.0", "") for trip_id in ("headless", "joined", "reversed")
    ]


def test_cleaning_before_load_does_not_change_result(warehouse, stage):
    stage(
        *make_batch(1, make_trip("one"), INVERTED),
        *make_batch(2, BAD_TIME, INVERTED),
        *make_batch(3, INVERTED)
    )
    clean_batches(warehouse)
    assert ids(read_remaining_staged_rows(warehouse.snapshot())) == [
        "bad time",
        "inverted",
        "one",
    ]
    load_batches(warehouse)
    assert collect_batch_log(warehouse) == [
        ("1.csv", "loaded", 2, 1, 1, 0),
        ("2.csv", "clean_failed", 2, 0, 0, 0),
        ("3.csv", "loaded", 1, 1, 0, 0),
    ]
    assert collect_sorted_tuples(warehouse.read(REJECTS), "batch_id") == [(1,), (3,)]
    assert warehouse.read(STAGING).isEmpty()


def test_uncommitted_load_is_invisible_and_safe_to_retry(warehouse, stage):
    stage(*make_batch(1, make_trip("one"), INVERTED))
    assert prepare_load(warehouse.snapshot()).folders[TRIPS]
    assert warehouse.read(TRIPS).isEmpty() and warehouse.read(REJECTS).isEmpty()
    for _ in range(2):
        load_batches(warehouse)
    assert (ids(warehouse.read(TRIPS)), ids(warehouse.read(REJECTS))) == (
        ["one"],
        ["inverted"],
    )


def test_last_load_to_commit_skips_duplicates_and_gets_later_timestamp(
    warehouse, stage
):
    stage(
        *make_batch(1, make_trip("both"), make_trip("slow")),
        *make_batch(2, make_trip("both"))
    )
    pending_load = prepare_load(warehouse.snapshot(), only=col("batch_id") == 1)
    load_batches(warehouse, only=col("batch_id") == 2)
    update_shifts(warehouse)
    commit_load(pending_load)
    update_shifts(warehouse)
    assert collect_sorted_tuples(warehouse.read(TRIPS), "trip_id", "batch_id") == [
        ("both", 2),
        ("slow", 1),
    ]
    assert collect_batch_log(warehouse) == [
        ("1.csv", "loaded", 2, 0, 1, 1),
        ("2.csv", "loaded", 1, 0, 1, 0),
    ]
    assert collect_sorted_tuples(read_shifts(warehouse), "trip_count") == [(2,)]


def test_last_load_to_commit_rewrites_only_conflicting_partitions(warehouse, stage):
    stage(
        *make_batch(1, make_trip("both"), make_trip("next week", 170, 171)),
        *make_batch(2, make_trip("both"))
    )
    pending_load = prepare_load(warehouse.snapshot(), only=col("batch_id") == 1)
    load_batches(warehouse, only=col("batch_id") == 2)
    commit_load(pending_load)
    committed_folders = warehouse.snapshot().folders_of(TRIPS)
    assert [folder in committed_folders for folder in pending_load.folders[TRIPS]] == [
        False,
        True,
    ]
    update_shifts(warehouse)
    assert collect_sorted_tuples(read_shifts(warehouse), "trip_count") == [(1,), (1,)]


def test_concurrent_loads_of_same_batch_raise_commit_conflict(warehouse, stage):
    stage(*make_batch(1, make_trip("one"), INVERTED))
    conflicting_load = prepare_load(warehouse.snapshot())
    load_batches(warehouse)
    with pytest.raises(CommitConflict):
        commit_load(conflicting_load)
    assert collect_batch_log(warehouse) == [("1.csv", "loaded", 2, 1, 1, 0)]


def test_failed_worker_leaves_only_its_own_batches_pending(
    warehouse, stage, monkeypatch
):
    def commit_or_fail(load) -> None:
        if load.outcomes.first().batch_id == 0:
            raise OSError("worker lost")
        commit_load(load)

    stage(*make_batch(0, make_trip("waits")), *make_batch(1, make_trip("loads")))
    monkeypatch.setattr(loading, "commit_load", commit_or_fail)
    with pytest.raises(OSError, match="worker lost"):
        loading.load_concurrently(warehouse, workers=2)
    assert ids(warehouse.read(TRIPS)) == ["loads"]
    assert ids(read_remaining_staged_rows(warehouse.snapshot())) == ["waits"]


def test_concurrent_workers_insert_each_new_trip_once(spark, awkward_dir):
    inserted = collect_sorted_tuples(
        queries.load_batches_concurrently(spark, awkward_dir)
    )
    candidates = collect_sorted_tuples(run_sql(INSERT_CANDIDATES, awkward_dir))
    assert set(inserted) <= set(candidates)
    assert [row[:2] for row in inserted] == sorted({row[:2] for row in candidates})


def test_worker_pool_logs_every_step_for_each_file(spark, awkward_dir):
    steps_df = queries.ingest_with_worker_pool(spark, awkward_dir)
    assert_matches_sql(
        steps_df.drop("worker_no", "n_inserted"), FILE_STEP_LOG, awkward_dir
    )
    expected_inserts = sum(run_sql(FILE_LEDGER, awkward_dir)["n_inserted"].to_pylist())
    assert steps_df.agg(F.sum("n_inserted")).first()[0] == expected_inserts
    assert collect_sorted_tuples(steps_df.select("worker_no").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_salvage_loads_valid_rows_and_quarantines_unparseable_rows(warehouse, stage):
    stage(
        *make_batch(1, make_trip("saved"), make_trip("known"), BAD_NUMBER, INVERTED),
        *make_batch(2, make_trip("known"))
    )
    load_batches(warehouse)
    for _ in range(2):
        salvage_failed(warehouse)
    assert collect_batch_log(warehouse)[0] == ("1.csv", "salvaged", 4, 2, 1, 1)
    quarantined = collect_sorted_tuples(
        warehouse.read(QUARANTINE), "source", "reason", "trip_seconds"
    )
    assert quarantined == [("/inbox/1.csv", "unreadable", "12.5")]
    assert read_remaining_staged_rows(warehouse.snapshot()).isEmpty()


def test_corrections_propagate_to_shifts_and_are_idempotent(
    spark, warehouse, stage, tmp_path
):
    stage(*make_batch(1, make_trip("moved"), make_trip("stays", 9, 10)))
    load_batches(warehouse)
    update_shifts(warehouse)
    rows = make_batch(2, make_trip("moved", 20, 21, trip_total=7), BAD_TIME)
    corrections_df = spark.read.parquet(
        write_dataset(tmp_path / "corrections", "staged_trips", rows)
    )
    for action in ("updated", "kept"):
        merged_df = apply_corrections(warehouse, corrections_df)
        assert collect_sorted_tuples(merged_df, "trip_id", "action") == [
            ("moved", action),
            ("stays", "kept"),
        ]
    update_shifts(warehouse)
    assert collect_sorted_tuples(read_shifts(warehouse), "lo", "shift_total") == [
        (at_hour(9), 10),
        (at_hour(20), 7),
    ]
