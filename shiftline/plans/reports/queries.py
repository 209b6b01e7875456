"""Run the reports over a folder of input datasets."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftline.plans.ingest.archive import (
    restore_exports,
    restore_intake,
    run_during_import,
)
from shiftline.plans.reports.display import format_for_display, render_weekly_tables
from shiftline.plans.reports.flows import (
    refresh_report,
    build_report_from_exports,
    ingest_and_report,
)
from shiftline.plans.reports.weekly import (
    build_company_report,
    find_revised_ranks,
    build_weekly_report,
)
from shiftline.plans.shifts.incremental import refresh_shifts
from shiftline.plans.shifts.model import build_shifts
from shiftline.plans.shifts.queries import LAST_RUN
from shiftline.sources.datasets import read_dataset, read_trips
from shiftline.sources.scratch import materialize, scratch_path
from shiftline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def weekly_top_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shifts table from the trips and return the top ten shifts per week."""
    return refresh_report(Warehouse.scratch(spark), read_trips(spark, data_dir))


def weekly_report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the weekly report as one table per week and return the displayed rows."""
    display_df = materialize(
        format_for_display(
            build_weekly_report(build_shifts(read_trips(spark, data_dir)))
        )
    )
    for table in render_weekly_tables(display_df):
        log.info("\n%s", table)
    return display_df


def export_to_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk exports into an empty warehouse and return the weekly report."""
    exports_path = restore_exports(spark, data_dir)
    return build_report_from_exports(
        Warehouse.scratch(spark), exports_path, scratch_path(spark, "intake")
    )


def intake_to_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load intake files into a warehouse with existing trips and shifts and return the report."""
    warehouse = Warehouse.scratch(spark)
    folder = run_during_import(
        warehouse, data_dir, lambda: restore_intake(spark, data_dir)
    )
    refresh_shifts(warehouse)
    return ingest_and_report(
        warehouse, folder, read_dataset(spark, data_dir, "intake_files")
    )


def company_top_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten shifts per company and week."""
    return build_company_report(read_trips(spark, data_dir))


def report_revisions(
    spark: SparkSession, data_dir: str, published_at: datetime = LAST_RUN
) -> DataFrame:
    """Return the report rows changed by late-arriving trips since ``published_at``."""
    return find_revised_ranks(read_trips(spark, data_dir), published_at)
