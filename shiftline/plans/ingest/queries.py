"""Run the ingest jobs on a directory of input datasets, each in an isolated warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.ingest.archive import (
    read_inserted_trips,
    restore_exports,
    restore_intake,
    create_warehouse_with_trips,
    run_during_import,
)
from shiftline.plans.ingest.cleaning import clean_batches
from shiftline.plans.ingest.corrections import apply_corrections
from shiftline.plans.ingest.exports import split_exports
from shiftline.plans.ingest.intake import (
    ingest_folder,
    stage_files,
    stage_folder,
    stage_parquet,
)
from shiftline.plans.ingest.ledger import (
    BatchStatus,
    count_written_rows,
    has_status,
    read_ledger,
    summarize_repeated_attempts,
    scan_staging_storage,
)
from shiftline.plans.ingest.lenient import load_leniently, salvage_failed
from shiftline.plans.ingest.loading import load_batches, load_concurrently, prepare_load
from shiftline.plans.ingest.rules import GLOBAL_KEY, STAGED_ROW_KEY, WEEKLY_KEY
from shiftline.plans.ingest.storage import (
    compact,
    describe_weekly_partitions,
    import_trips,
)
from shiftline.plans.ingest.workers import STEP_LOG, ingest_with_workers
from shiftline.plans.tables import RAW_ROW_COLUMNS, REJECTS, STAGING, TRIPS
from shiftline.schemas import REQUIRED_FIELDS, RIDE_FIELDS
from shiftline.session import run_concurrently
from shiftline.sources.datasets import (
    dataset_path,
    read_dataset,
    read_staged,
    read_trips,
)
from shiftline.sources.replay import (
    NUM_REPLAY_BATCHES,
    compute_split_points,
    part_number,
)
from shiftline.sources.scratch import scratch_path, scratch_scope
from shiftline.sources.text_files import relative_file_path, read_text_files
from shiftline.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("n_staged", "n_rejected", "n_inserted", "n_duplicate")
_FILE_OUTCOME_COLUMNS = (
    "batch_id AS file_id",
    "source AS path",
    "status",
    *_COUNT_COLUMNS,
)


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse_with_trips(spark, data_dir)
    stage_parquet(warehouse, dataset_path(data_dir, "staged_trips"))
    return warehouse


def split_export_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exports into weekly files, then read the files back and return their lines."""
    output_dir = scratch_path(spark, "weekly")
    written_files = split_exports(
        spark, restore_exports(spark, data_dir), output_dir
    ).written
    text_files = read_text_files(spark, output_dir)
    file_names = text_files.files.select(
        "file_id", relative_file_path(spark, output_dir).alias("name")
    )
    lines = text_files.lines.join(file_names.join(written_files, "name"), "file_id")
    return lines.selectExpr("export_id", "file_name", "line_no AS position", "line")


def ingest_intake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the intake folder and return all trips, with the source file ID of each new trip."""
    warehouse = Warehouse.scratch(spark)
    folder = run_during_import(
        warehouse, data_dir, lambda: restore_intake(spark, data_dir)
    )
    ingest_folder(warehouse, folder, read_dataset(spark, data_dir, "intake_files"))
    return warehouse.read(TRIPS).selectExpr(
        *RIDE_FIELDS, "trip_week", "hi", "batch_id AS file_id"
    )


def ingest_with_worker_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, clean, load and drop the intake files with four workers and return the step log."""
    warehouse = Warehouse.scratch(spark)
    folder = run_during_import(
        warehouse, data_dir, lambda: restore_intake(spark, data_dir)
    )
    ingest_with_workers(
        warehouse, folder, read_dataset(spark, data_dir, "intake_files")
    )
    return warehouse.read(STEP_LOG).drop("error")


def clean_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged batches and return the rejects table."""
    warehouse = Warehouse.scratch(spark)
    stage_parquet(warehouse, dataset_path(data_dir, "staged_trips"))
    clean_batches(warehouse)
    return warehouse.read(REJECTS).selectExpr(*RAW_ROW_COLUMNS)


def load_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches, deduplicating by trip ID and week, and return the inserted trips."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    load_batches(warehouse)
    return read_inserted_trips(warehouse).selectExpr(
        *RIDE_FIELDS, "trip_week", "hi", "batch_id"
    )


def drop_loaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the batches into staging, load and drop them, and return the data left in staging."""
    warehouse = Warehouse.scratch(spark)
    path = dataset_path(data_dir, "staged_trips")
    run_during_import(
        warehouse, data_dir, lambda: stage_parquet(warehouse, path, copy=True)
    )
    load_batches(warehouse)
    return scan_staging_storage(warehouse)


def load_trips_global_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches, deduplicating globally by trip ID, and return the inserted trips."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    load_batches(warehouse, key=GLOBAL_KEY)
    output_columns = (*REQUIRED_FIELDS, "trip_total", "trip_week", *STAGED_ROW_KEY)
    return read_inserted_trips(warehouse).select(*output_columns)


def load_batches_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches with four workers and return each new trip's source batch and row."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    load_concurrently(warehouse)
    return read_inserted_trips(warehouse).select(*WEEKLY_KEY, *STAGED_ROW_KEY)


def resume_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and restart, then count each batch's rows in the output tables.

    The first third of the batches is loaded. The second is written but never committed, to
    simulate a worker failure. A new warehouse instance then resumes from the persisted state.
    """
    interrupted = _create_staged_warehouse(spark, data_dir)
    split_index = part_number(
        "batch_id", compute_split_points(read_staged(spark, data_dir), "batch_id", 3)
    )
    with scratch_scope(spark):
        run_concurrently(
            spark,
            [
                lambda: load_batches(interrupted, only=split_index == 0),
                lambda: prepare_load(interrupted.snapshot(), only=split_index == 1),
            ],
        )
    restarted = Warehouse(spark, interrupted.root)
    load_batches(restarted)
    return count_written_rows(restarted.snapshot())


def load_with_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows, quarantining invalid ones, and return each row's outcome."""
    return load_leniently(
        create_warehouse_with_trips(spark, data_dir), read_staged(spark, data_dir)
    )


def salvage_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches, salvage valid rows from failed ones and return the salvage counts."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    load_batches(warehouse)
    salvage_failed(warehouse)
    salvaged = read_ledger(warehouse.snapshot()).filter(
        has_status(BatchStatus.SALVAGED)
    )
    return salvaged.select("batch_id", "source", *_COUNT_COLUMNS)


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows as corrections and return every trip with its merge action."""
    merged = apply_corrections(
        create_warehouse_with_trips(spark, data_dir), read_staged(spark, data_dir)
    )
    return merged.selectExpr(*RIDE_FIELDS, "action")


def store_trips_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trips in batches, compact the weekly partitions and return their statistics."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    split_index = part_number("created_at", compute_split_points(trips, "created_at"))
    for i in range(NUM_REPLAY_BATCHES):
        import_trips(warehouse, trips.filter(split_index == i))
    compact(warehouse)
    return describe_weekly_partitions(warehouse.read(TRIPS))
