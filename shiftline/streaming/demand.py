"""Aggregate pickups and revenue per community area over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from shiftline.functions.times import week_start
from shiftline.operators.keyed import merge_upsert
from shiftline.schemas import TIMESTAMP
from shiftline.sources.scratch import materialize
from shiftline.sources.warehouse import (
    Table,
    Transaction,
    Warehouse,
    count_rows_per_week,
)
from shiftline.streaming.runner import commit_batches, state_partitions

WINDOW = "1 hour"
SLIDE = "15 minutes"
STATE_PARTITIONS = 8

DEMAND_INPUTS = ("pickup_community_area", "trip_start", "trip_total")

AREA_DEMAND = Table(
    "area_demand",
    {
        "pickup_area": "int",
        "window_start": TIMESTAMP,
        "pickups": "bigint",
        "total": "double",
        "window_week": TIMESTAMP,
    },
    week_column="window_week",
)


def maintain_area_demand(
    trips: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    n_state_stores: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch into :data:`AREA_DEMAND`.

    There is no watermark, so arbitrarily late trips are counted. The state store holds one row
    per area and window, so it grows with the time range rather than the number of trips.
    ``n_state_stores`` cannot be changed after the first run.
    """
    window_aggregates = (
        trips.withColumnRenamed("pickup_community_area", "pickup_area")
        .filter("pickup_area IS NOT NULL")
        .groupBy(
            "pickup_area",
            window("trip_start", WINDOW, SLIDE).start.alias("window_start"),
        )
        .agg(count("*").alias("pickups"), F.sum("trip_total").alias("total"))
        .withColumn("window_week", week_start("window_start"))
    )
    with state_partitions(trips.sparkSession, n_state_stores):
        return commit_batches(
            window_aggregates, warehouse, AREA_DEMAND.name, _upsert_demand, every
        )


def _upsert_demand(changes: Transaction, windows: DataFrame) -> None:
    updates = materialize(windows)
    weeks = count_rows_per_week(updates, "window_week")
    existing = changes.read(AREA_DEMAND, weeks)
    merged = merge_upsert(existing, updates, ["pickup_area", "window_start"])
    changes.replace(AREA_DEMAND, merged, weeks)
