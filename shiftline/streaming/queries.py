"""Replay a folder of input datasets through the streaming jobs.

The input is split into several batches, and each job is stopped and restarted between them.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftline.plans.ingest.archive import read_inserted_trips, run_during_import
from shiftline.plans.ingest.ledger import BatchStatus, has_status, read_ledger
from shiftline.plans.ingest.rules import STAGED_ROW_KEY, WEEKLY_KEY
from shiftline.plans.shifts.incremental import read_shifts
from shiftline.plans.shifts.model import SHIFT_INPUTS
from shiftline.plans.tables import MARKED_FILES
from shiftline.schemas import DATASETS, RIDE_FIELDS
from shiftline.sources.datasets import read_dataset, stream_parquet
from shiftline.sources.replay import NUM_REPLAY_BATCHES, Deliveries
from shiftline.sources.scratch import scratch_scope
from shiftline.sources.warehouse import Warehouse
from shiftline.streaming.closing import CLOSED_SHIFTS, emit_closed_shifts
from shiftline.streaming.demand import AREA_DEMAND, DEMAND_INPUTS, maintain_area_demand
from shiftline.streaming.intake import watch_intake
from shiftline.streaming.quality import (
    BATCH_METRICS,
    VALID_TRIPS,
    deduplicate,
    monitor_rejects,
)
from shiftline.streaming.shifts import (
    LIVE_SHIFTS,
    TOP_SHIFTS,
    maintain_shifts,
    maintain_top_shifts,
)
from shiftline.streaming.status import STATUS_INPUTS, TAXI_STATUS, maintain_taxi_status

_ARRIVAL_ORDER = {"trips": "created_at", "staged_trips": "batch_id"}


def _replay(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    inputs: Collection[str] | None = None,
    deliveries: int = NUM_REPLAY_BATCHES,
) -> Warehouse:
    """Stream a dataset, or only its ``inputs`` columns, through ``job`` into a new warehouse."""
    warehouse = Warehouse.scratch(spark)
    order_col = _ARRIVAL_ORDER[dataset]
    columns = {
        name: data_type
        for name, data_type in DATASETS[dataset].items()
        if inputs is None or name in inputs or name == order_col
    }
    with scratch_scope(spark):
        df = read_dataset(spark, data_dir, dataset).selectExpr(*columns)
        Deliveries.of_rows(df, order_col, deliveries).feed(
            lambda folder: job(stream_parquet(spark, folder, columns), warehouse)
        )
    return warehouse


def stream_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the shifts from the stream of loaded trips and return the final table."""
    warehouse = _replay(spark, data_dir, "trips", maintain_shifts, SHIFT_INPUTS)
    return read_shifts(warehouse, table=LIVE_SHIFTS).drop("shift_id")


def stream_closed_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shifts emitted as final with an allowed lateness of two weeks."""
    warehouse = _replay(spark, data_dir, "trips", emit_closed_shifts)
    return warehouse.read(CLOSED_SHIFTS)


def stream_weekly_top_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weekly top ten shifts from the trip stream and return the final table."""
    warehouse = _replay(spark, data_dir, "trips", maintain_top_shifts, SHIFT_INPUTS)
    return warehouse.read(TOP_SHIFTS).drop("hi")


def stream_taxi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each taxi's last dropoff and current session, and return the final table."""
    warehouse = _replay(spark, data_dir, "trips", maintain_taxi_status, STATUS_INPUTS)
    return warehouse.read(TAXI_STATUS).drop("last_start", "current_hi")


def stream_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue per area over sliding one-hour windows of the trip stream."""
    warehouse = _replay(spark, data_dir, "trips", maintain_area_demand, DEMAND_INPUTS)
    return warehouse.read(AREA_DEMAND).drop("window_week")


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return the first valid version of each trip."""
    valid_trips = _replay(spark, data_dir, "staged_trips", deduplicate).read(
        VALID_TRIPS
    )
    trip_columns = ("taxi_id", "trip_start", "trip_end", "trip_total")
    return valid_trips.select(*WEEKLY_KEY, *trip_columns, *STAGED_ROW_KEY)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged batches and return the reject metrics and alert flag for each."""
    return _replay(spark, data_dir, "staged_trips", monitor_rejects).read(BATCH_METRICS)
