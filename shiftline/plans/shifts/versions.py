"""Keep one version of the shifts table per load month, to reproduce historical metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, trunc

from shiftline.functions.times import week_start
from shiftline.operators.incremental import incremental_filter
from shiftline.operators.intervals import measure_aggregates
from shiftline.operators.stacking import union_all
from shiftline.plans.shifts.incremental import (
    get_high_water_mark,
    read_shifts,
    merge_new_loads,
)
from shiftline.sources.warehouse import Warehouse

_TAG_PREFIX = "shifts of "


def write_monthly_versions(warehouse: Warehouse, trips: DataFrame) -> None:
    """Update the shifts one ``created_at`` month at a time and tag each commit with its month.

    Versions share the data files of unchanged week partitions.
    """
    load_month = trunc("created_at", "month")
    new_trips = incremental_filter(
        trips, "created_at", after=get_high_water_mark(warehouse.snapshot())
    )
    for (month,) in sorted(new_trips.select(load_month).distinct().collect()):
        with warehouse.transaction() as txn:
            merge_new_loads(txn, trips.filter(load_month <= month))
            txn.tag(f"{_TAG_PREFIX}{month}")


def list_version_months(warehouse: Warehouse) -> list[date]:
    """Return the first day of each month that has a tagged version, in ascending order."""
    tags = [tag for tag in warehouse.snapshot().tags if tag.startswith(_TAG_PREFIX)]
    return sorted(date.fromisoformat(tag.removeprefix(_TAG_PREFIX)) for tag in tags)


def read_version(warehouse: Warehouse, month: date) -> DataFrame:
    """Read the shifts as of the end of the load month that starts on ``month``."""
    version = warehouse.snapshot().tags.get(f"{_TAG_PREFIX}{month}")
    if version is None:
        raise LookupError(f"the shifts have no version for the month from {month}")
    return read_shifts(warehouse.snapshot(version))


def compute_weekly_metrics_by_version(warehouse: Warehouse) -> DataFrame:
    """Compute weekly shift counts and totals for each monthly version."""
    versions = {
        month: read_version(warehouse, month)
        for month in list_version_months(warehouse)
    }
    versioned_shifts = [
        shifts.withColumn("version_month", lit(month).cast("date"))
        for month, shifts in (
            versions or {None: read_shifts(warehouse, weeks=())}
        ).items()
    ]
    return (
        union_all(*versioned_shifts)
        .groupBy("version_month", week_start("lo").alias("shift_week"))
        .agg(
            count("*").alias("n_shifts"),
            *measure_aggregates(
                {"trip_count": "sum", "shift_total": "sum", "updated_at": "max"}
            ),
        )
    )
