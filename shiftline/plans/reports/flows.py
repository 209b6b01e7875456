"""End-to-end weekly report pipelines. Failed steps raise, so a stale report is never returned."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftline.functions.times import TICK, timestamp
from shiftline.operators.ordered import with_position
from shiftline.plans.ingest.exports import split_exports
from shiftline.plans.ingest.intake import ingest_folder
from shiftline.plans.reports.weekly import TOP_N, build_weekly_report
from shiftline.plans.shifts.incremental import read_shifts, update_shifts
from shiftline.sources.scratch import scratch_scope
from shiftline.sources.text_files import describe_files, list_files, relative_file_path
from shiftline.sources.warehouse import Warehouse


def refresh_report(
    warehouse: Warehouse, trips: DataFrame | None = None, places: int = TOP_N
) -> DataFrame:
    """Update the shifts table and return the top shifts for each week."""
    update_shifts(warehouse, trips)
    return build_weekly_report(read_shifts(warehouse), places)


def ingest_and_report(
    warehouse: Warehouse, folder: str, notifications: DataFrame | None = None
) -> DataFrame:
    """Ingest pending files into an existing warehouse, update the shifts and return the report."""
    ingest_folder(warehouse, folder, notifications)
    return refresh_report(warehouse)


def build_report_from_exports(
    warehouse: Warehouse, exports_path: str, intake_folder: str
) -> DataFrame:
    """Split bulk exports by week into ``intake_folder``, ingest the files and return the report.

    The weekly files are written in parallel, so their modification times do not give a reliable
    order. They are ingested in order of export, then week.
    """
    spark = warehouse.spark
    now = datetime.now(UTC).replace(tzinfo=None)
    with scratch_scope(spark):
        weekly_files = split_exports(spark, exports_path, intake_folder).written
        load_order = with_position(
            weekly_files, ["arrived_at", "export_id", "week"], "turn"
        )
        notifications = (
            describe_files(spark, list_files(spark, intake_folder))
            .select(
                "file_id",
                "path",
                relative_file_path(spark, intake_folder).alias("name"),
            )
            .join(load_order, "name")
            .withColumn("arrived_at", timestamp(now) + col("turn") * TICK)
        )
        ingest_folder(warehouse, intake_folder, notifications)
    return refresh_report(warehouse)
