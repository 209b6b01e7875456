"""Prune a table's weekly partitions using per-folder min/max statistics.

The partition value bounds the start times of its rows, but not their end times or load times.
Folders are immutable, so their statistics are computed once, by the first job that needs them.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, regexp_extract

from shiftline.functions.times import day_number, week_start_date
from shiftline.schemas import TIMESTAMP
from shiftline.sources.warehouse import Table, Transaction, week_of

EXTENTS = Table(
    "extents",
    {
        "folder": "string",
        "last_day": "int",
        "first_load": TIMESTAMP,
        "last_load": TIMESTAMP,
    },
)

# An inclusive (first, last) date range, in days since 1970-01-01.
DaySpan = tuple[int, int]


def to_epoch_day(value: date | datetime) -> int:
    """Return the number of days since 1970-01-01."""
    return value.toordinal() - date(1970, 1, 1).toordinal()


def collect_day_spans(df: DataFrame, lo: str = "lo", hi: str = "hi") -> list[DaySpan]:
    """Collect disjoint day spans covering every row of ``df``, at most one span per week."""
    weekly_bounds = df.groupBy(week_start_date(lo)).agg(
        day_number(F.min(lo)), day_number(F.max(hi))
    )
    spans: list[DaySpan] = []
    for _, start, end in sorted(weekly_bounds.collect()):
        if spans and start <= spans[-1][1] + 1:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def compute_extents(txn: Transaction, table: Table) -> list[Row]:
    """Return :data:`EXTENTS` rows for a trips or shifts table, appending any for new folders."""
    folders, extents_by_folder = txn.folders_of(table), {}
    if folders and txn.folders_of(EXTENTS):
        stored_extents = txn.read(EXTENTS).filter(col("folder").isin(folders))
        extents_by_folder = {row.folder: row for row in stored_extents.collect()}
    if new_folders := [folder for folder in folders if folder not in extents_by_folder]:
        load_time_column = (
            "created_at" if "created_at" in table.columns else "updated_at"
        )
        folder = regexp_extract(input_file_name(), r"([^/]+/[^/]+/[^/]+)/[^/]+$", 1)
        folder_stats = (
            txn.warehouse.read_folders(table, new_folders)
            .withColumn("folder", folder)
            .groupBy("folder")
            .agg(
                day_number(F.max("hi")),
                F.min(load_time_column),
                F.max(load_time_column),
            )
        )
        new_extents = txn.append(
            EXTENTS, folder_stats.toDF(*EXTENTS.columns), rebalance=False
        )
        extents_by_folder |= {row.folder: row for row in new_extents.collect()}
    return [extents_by_folder[folder] for folder in folders]


def weeks_overlapping(extents: Iterable[Row], spans: Sequence[DaySpan]) -> set[date]:
    """Return the weekly partitions that may contain rows overlapping any of ``spans``."""
    return {
        week
        for week, last_day in ((week_of(row.folder), row.last_day) for row in extents)
        if any(to_epoch_day(week) <= end and start <= last_day for start, end in spans)
    }


def weeks_loaded_between(
    extents: Iterable[Row], start: datetime, end: datetime = datetime.max
) -> set[date]:
    """Return the weekly partitions that may contain rows loaded within ``[start, end]``."""
    matching_extents = (
        row for row in extents if start <= row.last_load and row.first_load <= end
    )
    return {week_of(row.folder) for row in matching_extents}
