"""Find the weeks for which a sender's file is missing or failed to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    lit,
    make_date,
    regexp_extract,
    sequence,
    unix_date,
)

from shiftline.functions.columns import first_matching_name
from shiftline.functions.numbers import zero_if_null
from shiftline.functions.times import iso_year, week_start_date
from shiftline.plans.ingest.cleaning import compute_batch_outcomes
from shiftline.plans.ingest.intake import validate_files, parse_staged_rows
from shiftline.plans.ingest.ledger import BatchStatus, has_status
from shiftline.plans.ingest.rules import validate_rows
from shiftline.schemas import TIMESTAMP
from shiftline.sources.scratch import materialize

_WEEKLY_PATH_PATTERN = (
    r"(?s)^(.*/|)trips-([1-9][0-9]{3})-week-([1-9][0-9]?)(?:\.staged|\.failed)?\.csv\z"
)


def weekly_files(notifications: DataFrame) -> DataFrame:
    """Return distinct files named for a valid ISO week, with ``folder`` and ``week`` (Monday)."""
    folder, year, week_no = (
        regexp_extract("path", _WEEKLY_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    year = year.try_cast("int")
    week_no = week_no.try_cast("int")
    # January 4 is always in ISO week 1.
    week = date_add(week_start_date(make_date(year, lit(1), lit(4))), 7 * (week_no - 1))
    valid_files = notifications.withColumns({"folder": folder, "week": week}).filter(
        iso_year("week") == year
    )
    return valid_files.select(
        "file_id", "path", "arrived_at", "folder", "week"
    ).distinct()


def loadable_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Dry-run the ingestion of ``files`` and return the file_id of each one that would load."""
    entries = materialize(validate_files(files, lines))
    outcomes = compute_batch_outcomes(
        validate_rows(parse_staged_rows(entries, lines)), BatchStatus.LOADED
    )
    statuses = entries.select("batch_id", "status").union(
        outcomes.select("batch_id", "status")
    )
    return statuses.filter(has_status(BatchStatus.LOADED)).selectExpr(
        "batch_id AS file_id"
    )


def weekly_coverage(files: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return the delivery status per folder and week for the output of :func:`weekly_files`.

    Each folder is covered from its first week to the latest week across all folders.
    ``loaded_ids`` holds the file_id of each loaded file. The status is 'loaded', 'marked' (a file
    name indicates it was staged elsewhere), 'failed' or 'missing'.
    """
    received = materialize(
        files.join(loaded_ids.withColumn("loaded", lit(True)), "file_id", "left")
        .groupBy("folder", "week")
        .agg(
            count("*").alias("n_files"),
            F.min("arrived_at").alias("first_arrival"),
            bool_or("loaded").alias("loaded"),
            bool_or(col("path").endswith(".staged.csv")).alias("marked"),
        )
    )
    max_epoch_day = lit(received.agg(F.max(unix_date("week"))).first()[0]).cast("int")
    week_starts = sequence(
        F.min("week"), date_from_unix_date(max_epoch_day), expr("INTERVAL 7 DAYS")
    )
    expected_weeks = received.groupBy("folder").agg(explode(week_starts).alias("week"))
    status = first_matching_name(
        {"loaded": col("loaded"), "marked": col("marked"), "failed": col("n_files") > 0}
    )
    return expected_weeks.join(received, ["folder", "week"], "left").select(
        "folder",
        col("week").cast(TIMESTAMP).alias("week_start"),
        zero_if_null("n_files").alias("n_files"),
        "first_arrival",
        status.otherwise("missing").alias("status"),
    )
