"""Bootstrap the input folders and warehouse from archived datasets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.ingest.storage import import_trips
from shiftline.plans.tables import TRIPS
from shiftline.session import run_concurrently
from shiftline.sources.datasets import read_dataset, read_trips
from shiftline.sources.file_replay import restore_files
from shiftline.sources.line_writer import write_text_files
from shiftline.sources.scratch import scratch_path
from shiftline.sources.text_files import numbered_name
from shiftline.sources.warehouse import Warehouse


def restore_intake(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived intake files to a new folder and return its path."""
    files = read_dataset(spark, data_dir, "intake_files").select("file_id").distinct()
    lines = read_dataset(spark, data_dir, "intake_lines")
    folder = scratch_path(spark, "intake")
    restore_files(files, lines, folder)
    return folder


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived bulk exports to a new folder and return its path."""
    lines = read_dataset(spark, data_dir, "export_lines")
    folder = scratch_path(spark, "exports")
    write_text_files(lines.withColumn("name", numbered_name("export_id")), folder)
    return folder


def create_warehouse_with_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and import the trips dataset, partitioned by week."""
    warehouse = Warehouse.scratch(spark)
    import_trips(warehouse, read_trips(spark, data_dir))
    return warehouse


def run_during_import[Result](
    warehouse: Warehouse, data_dir: str, action: Callable[[], Result]
) -> Result:
    """Run ``action`` concurrently with the trips import and return the action's result."""
    trips = read_trips(warehouse.spark, data_dir)
    result, _ = run_concurrently(
        warehouse.spark, [action, lambda: import_trips(warehouse, trips)]
    )
    return result


def read_inserted_trips(warehouse: Warehouse) -> DataFrame:
    """Read the trips inserted by batch loads, excluding those from the initial import."""
    return warehouse.read(TRIPS).filter("batch_id IS NOT NULL")
